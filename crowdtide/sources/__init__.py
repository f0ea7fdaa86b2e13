"""Readers and writers for input tables, raw CSV directories, output datasets and stored tables."""
