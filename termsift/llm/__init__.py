"""Preparing text corpora for training language models: filtering, deduplication, labelling, mixing and packing."""
