"""Operators that prepare text corpora and their embeddings for training language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Those named ``with_...`` keep every
input row and add columns, overwriting any input columns with the same names.
"""
