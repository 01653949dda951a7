"""Category ranking, conversion and affinity jobs."""
