"""Operators that prepare text for training language models.

Every module holds one operator as functions over DataFrames; ``jobs`` applies
them to a folder of tables.
"""
