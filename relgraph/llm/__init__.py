"""Operators that prepare a text corpus for language-model training.

Every operator is a function over DataFrames with its own column arguments;
``queries`` applies each one to the ``documents`` table of a folder.
"""
