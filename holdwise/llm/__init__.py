"""Operators that prepare text for training language models.

Each module holds one operator as plain functions of DataFrames; ``queries``
applies them to the tables of one folder. The rest of the library does not
depend on this subpackage.
"""
