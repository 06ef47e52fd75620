"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface over DataFrames;
``reports`` applies them to the tables of a folder.
"""
