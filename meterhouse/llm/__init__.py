"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

The operators take and return DataFrames. Nothing else in the library depends on this package.
"""
