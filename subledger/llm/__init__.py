"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole table folders.
"""
