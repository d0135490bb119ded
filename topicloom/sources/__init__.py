"""Readers and writers for the input tables, text formats and stored results."""
