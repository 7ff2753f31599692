"""Preparing text for training language models, as Spark jobs over whole corpora.

Token encoding, exact and near duplicates, repeated passages, quality and language
classifiers, mixing to target weights, vector search, URL verdicts and secret scans.
"""
