"""Corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column; URL filters take
one with a ``url`` column. Nothing else in the library depends on this package.
"""
