"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` runs them on a
folder of tables.  Nothing outside this subpackage imports it.
"""
