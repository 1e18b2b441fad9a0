"""LLM training data preparation: filtering, deduplication, mixing, packing and storage.

Nothing else in the library depends on this package.
"""
