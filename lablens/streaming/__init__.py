"""Structured Streaming jobs over the peak and result exports."""
