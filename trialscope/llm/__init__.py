"""Preparation of text, page and embedding tables for model training."""
