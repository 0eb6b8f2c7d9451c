"""Operators for preparing training text: deduplication, filtering, labelling, tokenising and chat formatting."""
