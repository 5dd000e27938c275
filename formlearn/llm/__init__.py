"""Corpus preprocessing for language models: filtering, deduplication, mixing and tokenization.

The rest of the library doesn't depend on this package. Its README describes each operator.
"""
