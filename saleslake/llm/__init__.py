"""Operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns DataFrames; ``jobs``
applies them to a folder of tables. Nothing else in the library imports this package.
"""
