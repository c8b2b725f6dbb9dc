"""Corpus operators for training data: search, deduplication, tokens, archives and filters.

Nothing else in the library imports this package.
"""
