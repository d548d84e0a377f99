"""Readers for the review corpus, the stop-word file and the raw review feed."""
