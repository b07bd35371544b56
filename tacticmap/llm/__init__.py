"""Prepare text and embeddings for language model training: filter, deduplicate, mix and pack.

Nothing else in the library imports this package. Its operators take and return DataFrames. Unless
documented otherwise, they preserve all input rows and columns, and an added column overwrites any
input column of the same name.
"""
