"""Preparation of text corpora for training: placement, filtering, near-duplicates, mixing and token files."""
