"""Building blocks for language-model training data: cleaning, deduplication, matching and packing.

Each module holds one operator on DataFrames; ``jobs`` applies them to stored tables.  Nothing
outside this subpackage imports it.
"""
