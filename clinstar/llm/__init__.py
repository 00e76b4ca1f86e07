"""Preparation of text corpora for language-model training.

Each module holds one operator as DataFrame functions; ``queries`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of
a folder.  Nothing outside this package imports it.
"""
