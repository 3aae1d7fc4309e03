"""Operators that prepare text corpora for training language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. Nothing
else in the library depends on this subpackage.
"""
