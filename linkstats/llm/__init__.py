"""Operators for preparing language-model training data.

Scoring, deduplication, masking, mixing, packing and search over documents,
embeddings and conversations. Each module holds one operator and the query
that applies it to a folder of Parquet tables.
"""
