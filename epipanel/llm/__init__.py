"""Operators for preparing text corpora: scoring, filtering, deduplication, tokens, packing and vector search."""
