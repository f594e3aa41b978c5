"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors:
language identification, near-duplicate joins, repeated-passage removal,
toxicity scores, source mixing, size-bounded sharding, training order,
packing into fixed windows, and nearest-neighbour and top-k vector search.
``jobs`` applies them to the stored tables of a data folder.
"""
