"""Operators that prepare text corpora for language-model training.

They read plain DataFrames of documents or conversations. Nothing else in the
library depends on this subpackage.
"""
