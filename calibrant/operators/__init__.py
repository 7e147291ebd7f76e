"""Reusable DataFrame transformations.

Operators take column names as arguments, treat null as a regular grouping key, and remain exact on
heavily skewed data. Column names that start with an underscore are reserved for internal use.
"""
