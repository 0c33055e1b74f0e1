"""Operators that turn raw web text into language-model training data.

Each module holds one operator with its own DataFrame interface and a report
over the ``documents`` or ``embeddings`` table of a data folder.
"""
