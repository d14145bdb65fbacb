"""Text preprocessing for language model training: extraction, filtering, deduplication, redaction and packing.

Operators that add columns overwrite input columns of the same name and preserve all others.
Nothing else in the library depends on this package.
"""
