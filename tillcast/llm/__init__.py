"""Text corpus preparation for language model training: filtering, deduplication, privacy, mixing and tokenization.

Nothing else in the library depends on this package. See ``documents`` for how all operators handle edge-case rows.
"""
