"""Batch jobs: each reads the raw tables in ``data_dir`` and returns its result as a DataFrame.

A job that takes a ``task`` accepts a :class:`shoptrail.Task` or its JSON string. A job that takes a
``run`` also writes output; see :class:`shoptrail.sinks.reports.JobRun` for the output locations.
"""
