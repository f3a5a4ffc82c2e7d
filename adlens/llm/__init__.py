"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Each module is one
operator on DataFrames; ``adlens.llm.queries`` applies them to the tables of
a data folder.
"""
