"""Readers for landed tables, text files, captures and record streams."""
