"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions, and ``jobs``
applies them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""
