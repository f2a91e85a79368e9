"""Preparation of text corpora for language-model training.

Each module is one operator on DataFrames of documents, pages or
conversations. Nothing else in the library depends on this package.
"""
