"""Preparation of text corpora for language-model training: sharding, duplicate
passages and documents, personal data, toxicity, quality, benchmark leaks, token
counts and byte-level BPE. Nothing else in the library imports this package."""
