"""Operators that prepare a corpus for training language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Both may contain nulls and duplicates: null
text is treated as empty, and each row is a separate document. No other lastleg module imports this package.
"""
