"""Preparation of language-model training data: scoring, filtering, deduplication, mixing and sharding of documents.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them with production settings to the tables of one data folder.
"""
