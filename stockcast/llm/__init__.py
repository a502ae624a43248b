"""Preparing text for language-model training: cleaning, deduplication, mixing, tokenising and search."""
