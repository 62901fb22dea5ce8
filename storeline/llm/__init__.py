"""Corpus preparation for language-model training: deduplication, scans, quality
and toxicity scoring, source mixing and tokenisation of document tables."""
