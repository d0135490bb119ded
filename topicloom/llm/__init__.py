"""Operators that turn a corpus into training data for language models.

Each operator reads only the columns listed in its docstring and ignores all others, regardless of
their names. No other part of the library imports this subpackage.
"""
