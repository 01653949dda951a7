"""Product clicks by city and area."""
