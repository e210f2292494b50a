"""Operators that prepare web pages and documents as training data for language models.

Each operator takes and returns DataFrames and lives in a module of its own; ``queries`` applies
them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of one folder.
"""
