"""Preparation of documents for language-model training: scans, deduplication, scoring, packing and sharding."""
