"""Preparation of text corpora for training language models.

Each module holds one operator: scoring, mixing, archiving, sharding, quality
selection, packing, search, near-duplicate detection and token counting.
``jobs`` applies them to the corpus tables.
"""
