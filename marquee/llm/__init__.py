"""Preparation of text for training language models: de-duplication, filters, encoding, archives."""
