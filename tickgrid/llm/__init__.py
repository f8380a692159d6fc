"""Preparation of text corpora for language-model training.

Each module holds one operator over Spark tables and the named report built on it:
scoring and filtering of documents, removal of repeated text, source mixing, packing,
URL rules and vector search. Nothing outside this subpackage imports it.
"""
