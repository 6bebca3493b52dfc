"""Preparing text corpora for language-model training: copies, quality, mixing, packing."""
