"""Preparing text corpora for language-model training: scoring, deduplicating, mixing and packing documents."""
