"""Operators that turn raw documents into training data for language models.

Every operator takes a DataFrame with an id and a text column (other columns
are ignored, so their names cannot clash) and returns a new DataFrame keyed by
that id. ``queries`` applies each operator to the tables of one folder.
"""
