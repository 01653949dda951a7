"""Batch processing of a table of analysis tasks in one run."""
