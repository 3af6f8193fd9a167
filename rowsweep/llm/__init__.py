"""Operators that turn raw documents into training data.

Each module holds one operator with a general interface and, at its end, the
job that applies it to the ``documents`` or ``pages`` table of a folder.
"""
