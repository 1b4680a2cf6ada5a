"""Preparing text corpora for language-model training: dedup, quality, mixing and sharding."""
