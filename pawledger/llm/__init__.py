"""Operators that turn raw documents into training data for language models.

Each module holds one operator with its own general interface;
``queries`` applies them to the tables of a landing folder.
"""
