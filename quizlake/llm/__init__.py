"""Preparing text corpora for language models: extraction, filtering, deduplication, mixing, output."""
