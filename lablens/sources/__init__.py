"""Readers, declared schemas and JSON id-list parsing for the lab exports."""
