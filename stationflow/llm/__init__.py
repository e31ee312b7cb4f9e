"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator with a general interface; ``queries`` applies them to the stored
tables of a folder.  Nothing else in the library depends on this package.
"""
