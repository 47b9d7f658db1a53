"""Preparation of large text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its own parameters and outputs.
``jobs`` applies them to a folder of tables. Nothing else in the library imports this package.
"""
