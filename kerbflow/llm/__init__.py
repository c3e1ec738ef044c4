"""Operators that turn a text corpus into training data for language models.

Inputs are *documents*: DataFrames with ``doc_id`` (long) and ``text`` (string) columns, plus
``source`` or ``lang`` where documented. Extra columns never affect results, regardless of their
names. A *word* is a run of characters other than ASCII whitespace.
"""
