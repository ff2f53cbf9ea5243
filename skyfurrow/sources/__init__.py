"""Readers and writers for input tables, raw files, catalog tables and scratch storage."""
