"""Operators that prepare text corpora for language-model training:
deduplication, filtering, scoring, tokenization and packing."""
