"""Operators that prepare text corpora for language-model training: extraction, filters, deduplication and mixing."""
