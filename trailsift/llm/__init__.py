"""Operators that turn a raw corpus into training data for language models.

Documents have the columns ``doc_id`` (bigint) and ``text``; vectors have ``vec_id`` (bigint) and ``embedding``.
Nothing else in the library depends on this package.
"""
