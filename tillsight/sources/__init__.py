"""Readers and loaders for the sale tables."""
