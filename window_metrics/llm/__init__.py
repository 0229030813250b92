"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface over a DataFrame;
``queries`` applies them to the ``documents`` and ``pages`` tables.
"""
