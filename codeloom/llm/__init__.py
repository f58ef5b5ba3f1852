"""Operators for preparing text corpora: de-duplication, quality, mixing, packing, tokens."""
