"""Operators that turn a text corpus into training data for language models.

See ``README.md`` in this folder for an overview. No other module depends on this subpackage.
"""
