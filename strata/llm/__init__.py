"""Operators for preparing training text: filters, deduplication, tokenising and packing."""
