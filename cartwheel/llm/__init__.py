"""Preparing text for language-model training: scoring, filtering,
deduplication, tokenizing, packing and vector search over large corpora."""
