"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames: personal data, boilerplate
lines, vector search, source mixing, sharding, token counts, benchmark
contamination, near-duplicates, toxicity and web archives. ``queries`` applies
them to whole tables.
"""
