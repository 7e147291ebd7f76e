"""Operators that turn a raw text corpus into training data for language models.

The subpackage uses the library's general helpers, but nothing else in the library depends on it.
:mod:`calibrant.llm.queries` applies each operator to the corpus tables.
"""
