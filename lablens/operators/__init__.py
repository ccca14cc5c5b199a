"""Reusable DataFrame operators: joins, row picking and graph iterations."""
