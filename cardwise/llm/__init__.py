"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`cardwise.llm.jobs` has
the ready-made jobs over a data folder. Nothing else in the library imports
this subpackage.
"""
