"""Session analysis: summaries, segments, lengths and samples."""
