"""Product sales and relationships between products."""
