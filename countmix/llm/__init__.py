"""Operators for preparing text corpora: deduplication, scoring, mixing, tokenizing and search."""
