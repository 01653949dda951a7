"""Raw table ingestion and data quality checks."""
