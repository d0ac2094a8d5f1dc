"""Operators that prepare text corpora and web pages for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables. No other part of the library imports this package.
"""
