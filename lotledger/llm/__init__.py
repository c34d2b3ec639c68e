"""Preparing text for language-model training: filters, near-copies, leaks, packing and sharding."""
