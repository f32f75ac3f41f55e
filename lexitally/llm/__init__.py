"""Operators that prepare a corpus for language model training. See ``README.md`` in this directory.

Documents are rows of a DataFrame with an integer ``doc_id`` and a string ``text`` column. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""
