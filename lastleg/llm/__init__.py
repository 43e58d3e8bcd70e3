"""Preparation of text corpora for training language models.

Each module holds one operator and the query that applies it to whole tables.
"""
