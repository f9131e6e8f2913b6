"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Operators read only the columns they name, so extra input columns never collide with their internal columns.
Nothing else in the library depends on this package.
"""
