"""Operators that prepare a pre-training corpus: filter, deduplicate, score, search, tokenize and pack.

Nothing else in the library imports this package, so it can be omitted from an installation.
"""
