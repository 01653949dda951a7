"""Extracts of the reports' intermediate tables, for ad hoc SQL analysis."""
