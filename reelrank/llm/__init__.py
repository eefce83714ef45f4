"""Operators for preparing language-model training data: filtering, deduplication, mixing, tokenising and packing."""
