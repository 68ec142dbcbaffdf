"""Readers and writers for CSV exports, the raw zone, stored tables and file feeds."""
