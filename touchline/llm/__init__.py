"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Texts are read whole, statistics cover every
document, and intermediate tables are written to the cluster's shared checkpoint folder.
"""
