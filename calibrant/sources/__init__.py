"""Readers for tables and raw files, and fault-tolerant writers for results."""
