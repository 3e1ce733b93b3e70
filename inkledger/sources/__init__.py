"""Readers and writers for input tables, result tables, delimited text and the shared working directory."""
