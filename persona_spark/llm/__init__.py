"""Operators for preparing language-model training text: cleaning, filtering, counting, packing."""
