"""Preparing text corpora for language-model training.

Every module holds one operator on DataFrames; ``queries`` applies them to a
folder of stored tables.
"""
