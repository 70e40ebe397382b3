"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and, at its end, the report
that applies it to a folder of tables (``documents``, ``pages``, ...).
Nothing outside this subpackage depends on it.
"""
