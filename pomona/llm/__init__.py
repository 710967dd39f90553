"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Work on whole texts runs in Arrow
batches that are cut into slices of bounded size; everything that spans
documents is a Spark join or aggregation.
"""
