"""Batch and streaming readers for the shop's source data."""
