"""Text corpus preparation for language-model training: extraction, filtering, dedup, scoring, mixing and packing.

Each module defines one DataFrame operator and one job that applies it to a data directory.
Nothing else in the library depends on this package.
"""
