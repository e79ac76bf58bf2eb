"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, token files.

Every operator takes and returns DataFrames. Nothing else in the library
imports this package.
"""
