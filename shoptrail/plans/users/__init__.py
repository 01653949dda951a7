"""User activity, search behaviour and linked accounts."""
