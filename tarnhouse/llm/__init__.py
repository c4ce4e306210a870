"""Text corpus preparation for language model training: extract, filter, deduplicate, decontaminate and pack.

Nothing else in the library depends on this package.
"""
