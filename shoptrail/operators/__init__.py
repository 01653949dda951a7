"""General-purpose DataFrame operators that stay exact and well distributed under key skew."""
