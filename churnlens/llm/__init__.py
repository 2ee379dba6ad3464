"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator that takes a DataFrame and column names; ``queries`` applies them to
the ``documents`` and ``embeddings`` tables of a folder.
"""
