"""Corpus preparation for language-model training: filters, deduplication, scoring, mixing and extraction."""
