"""Operators that turn raw documents, pages and conversations into training data.

Each module holds one operator with a general DataFrame interface, and below it a job that applies
the operator to a table of a warehouse folder.
"""
