"""Preparation of text corpora for training language models: filters, de-duplication, mixing and sharding."""
