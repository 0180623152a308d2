"""Preparing web text for language-model training.

Capture archives with an index, URL filtering, quality rules, exact and near
deduplication of texts and vectors, source mixing, sharding, packing and token
accounting.  Nothing outside this subpackage depends on it.
"""
