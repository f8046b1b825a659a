"""Spark jobs that turn a normalised music catalogue into a knowledge base."""
