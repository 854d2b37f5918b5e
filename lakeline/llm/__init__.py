"""Operators that prepare text for language-model training: tokenising, deduplication, filtering, packing, search."""
