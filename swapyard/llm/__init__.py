"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; :mod:`swapyard.llm.jobs` runs them
over the ``documents`` table of a folder. Nothing outside this package imports it.
"""
