"""Preparation of training text: deduplication, filtering, tokenizing, packing and sharding of documents.

Each module holds one operator with a general interface on DataFrames, and the
job that applies it to the stored ``documents`` table.
"""
