"""Composed plans: warehouse models, features, segmentation and personas."""
