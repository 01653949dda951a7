"""Page flows, paths and conversion."""
