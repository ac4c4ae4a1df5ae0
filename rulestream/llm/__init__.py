"""Preparation of text corpora for training language models.

Each module holds one operator on plain tables of documents, web pages or chat
turns. The operators take any DataFrame with the named columns, keep extra
columns out of the way and run on tables of any size.
"""
