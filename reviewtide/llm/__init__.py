"""Operators that turn a raw text corpus into training data for language models.

Each module contains either one operator, which takes and returns DataFrames, or a supporting data structure.
``jobs`` applies the operators to a dataset's tables. Nothing else in the library imports this package.
"""
