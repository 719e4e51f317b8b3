"""Operators that prepare text collections for training language models.

Every operator takes and returns DataFrames.  A *documents* table has a
``doc_id`` and a ``text`` column; other columns are carried or ignored as the
operator's docstring says.  A null text counts as an empty one.
"""
