"""Operators for preparing large text corpora: de-duplication, scoring, mixing, search, tokens and shards."""
