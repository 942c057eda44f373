"""Operators for preparing text corpora: duplicates, leaks, secrets, quality, tokens, shards."""
