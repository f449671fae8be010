"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames and the job that applies it to
a table folder. Nothing outside this subpackage depends on it.
"""
