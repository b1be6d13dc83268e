"""Operators for preparing text corpora: cleaning, deduplication, mixing and encoding."""
