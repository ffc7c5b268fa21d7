"""Operators for preparing text corpora as language-model training data.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them with production parameters to the stored tables.
"""
