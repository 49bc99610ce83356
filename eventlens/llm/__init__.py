"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a data folder. The rest of the library does not depend on
this package.
"""
