"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to
whole tables in a folder. Nothing else in the library depends on this package.
"""
