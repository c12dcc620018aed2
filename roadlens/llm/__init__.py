"""Preparing text corpora for training language models.

Each module is one operator on a DataFrame of documents (an id column and a
text column); ``queries`` applies them to stored tables.
"""
