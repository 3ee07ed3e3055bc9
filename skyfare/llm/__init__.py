"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator with a general interface over DataFrames; ``jobs``
applies them with production settings to the ``documents``, ``pages``,
``benchmark`` and ``labels`` tables of a folder.
"""
