"""Operators that turn raw text into training data for language models.

Each module contains one operator or a shared helper, and ``queries`` applies the operators to whole
tables. Nothing else in the library depends on this package.
"""
