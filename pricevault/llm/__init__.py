"""Operators that prepare text corpora for training language models.

Each module is one operator: DataFrame in, DataFrame out.  queries.py applies
them to the corpus tables.  Nothing outside this package imports it.
"""
