"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to whole tables. Nothing else in the package imports this one.
"""
