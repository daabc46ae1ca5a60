"""Operators that prepare text corpora for training language models.

Nothing else in gridloom imports this package. Each operator takes and returns DataFrames, and
`queries` applies them to the tables in a data directory.
"""
