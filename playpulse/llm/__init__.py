"""Preparation of text and embedding tables for training language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to the landed ``documents`` and ``embeddings`` tables.
"""
