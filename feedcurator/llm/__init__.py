"""Preparation of language-model training text at scale."""
