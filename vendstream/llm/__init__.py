"""Preparing text corpora for language-model training: sharding, text
extraction, packing, de-duplication, decontamination, secret and quality
filters, and web archives."""
