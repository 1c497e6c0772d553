"""Preparation of language-model training data: cleaning, deduplication, packing, storage."""
