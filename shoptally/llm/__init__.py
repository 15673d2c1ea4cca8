"""Operators for preparing text, web pages and embeddings as training data.

Each module holds one operator with its own interface; ``jobs`` applies them to
a folder of tables. Nothing outside this package depends on it.
"""
