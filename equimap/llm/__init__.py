"""Preparation of text for language-model training: filtering, deduplication,
tokenization, packing, sharding, and reading and writing of web archives."""
