"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. ``jobs`` applies them to the tables in a data directory. Nothing else in the
library depends on this package.

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
