"""Operators for preparing language-model training text.

Every module holds one operator that works on DataFrames of documents or
vectors, and the query that runs it over a folder of tables.
"""
