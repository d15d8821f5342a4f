"""Preparing web text as training data for language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder
of tables.  Nothing else in the library depends on this package.
"""
