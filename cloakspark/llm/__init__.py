"""Preparing text for training language models: filters, deduplication, decontamination, sharding and packing."""
