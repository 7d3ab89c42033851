"""Preparing text corpora for language-model training: filtering, deduplication, scanning, packing and archiving."""
