"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; tokenization, hashing and scoring run inside Spark tasks.
"""
