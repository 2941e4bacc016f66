"""Operators that prepare a text corpus for language model training.

Most take a DataFrame of documents with an integer ``doc_id`` and ``text``; one takes embeddings, and another takes
conversation turns. Nothing else in the library depends on them.
"""
