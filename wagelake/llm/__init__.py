"""Corpus operators for preparing language-model training data.

Everything here runs as Spark jobs over whole tables: near-duplicate search,
mixing, sharding, pseudonyms, tokenising, language-model and toxicity scores.
No other part of the library imports this subpackage.
"""
