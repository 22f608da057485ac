"""Operators that turn a table of documents into language-model training data.

Each module holds one operator on plain DataFrames. Documents have the
columns ``doc_id`` (long) and ``text`` (string); further columns are ignored
unless a function says that it keeps them. ``jobs`` has one function of
``(spark, folder)`` per operator that runs it over whole stored tables.
"""
