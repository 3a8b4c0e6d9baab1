"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with a long ``doc_id`` and a string ``text``. Operators that add columns overwrite existing
columns of the same name and pass all others through. Nothing else in the library imports this package.
"""
