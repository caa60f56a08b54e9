"""Preparing text corpora for training language models: filters, dedup, mixing, search, tokens and archives."""
