"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents, conversations,
pages or vectors; ``jobs`` applies them to a folder of Parquet tables.  Nothing
else in the library imports this subpackage.
"""
