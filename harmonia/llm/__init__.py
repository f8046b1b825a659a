"""Corpus operators for training data: filtering, deduplication, mixing, tokens."""
