"""Text preprocessing for training data: filtering, deduplication, sanitization, tokenization and storage.

Nothing else in the library depends on this package.
"""
