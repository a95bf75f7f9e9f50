"""Preparing text corpora for training language models: scoring, filtering, deduplication, mixing and packing."""
