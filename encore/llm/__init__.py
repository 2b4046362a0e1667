"""Preparing text corpora for language-model training: cleaning, deduplicating, searching, mixing and packing."""
