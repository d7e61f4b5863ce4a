"""Preparation of text corpora for training language models: cleaning, screening, scoring and packing."""
