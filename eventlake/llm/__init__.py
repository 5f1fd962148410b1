"""Preparation of text corpora for language-model training: cleaning, dedup, mixing, packing, formatting."""
