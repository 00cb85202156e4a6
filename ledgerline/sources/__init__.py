"""Readers and writers: input tables, delivered files, stored tables and CSV exports."""
