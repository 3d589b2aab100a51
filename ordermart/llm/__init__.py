"""Preparing text for language-model training: cleaning, scoring, deduplicating and packing documents."""
