"""Preparation of language-model training data: filters, near-duplicate search,
source mixing, packing, archives and exact vector search on Spark."""
