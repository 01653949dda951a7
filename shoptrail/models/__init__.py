"""Models trained on the logs. Each can be saved, loaded and applied to new data."""
