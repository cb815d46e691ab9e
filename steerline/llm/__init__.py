"""Operators that prepare text and embeddings for training language models.

Documents have the columns ``doc_id`` (an integer) and ``text``; embeddings have ``vec_id`` and ``embedding``.
Inputs may have extra columns. Operators that return their input rows preserve these columns, unless an output
column of the same name overwrites one. All other operators ignore them.
"""
