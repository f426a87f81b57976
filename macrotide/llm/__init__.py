"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. Null
text is treated as empty. Other columns are ignored or passed through, regardless of their names.
"""
