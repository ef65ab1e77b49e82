"""Readers for the stored tables, raw export files and CSV layouts, and the writers."""
