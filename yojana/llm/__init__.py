"""Preparing text corpora for language-model training: fingerprints, filters, de-duplication, mixing, tokens."""
