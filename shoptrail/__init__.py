"""Clickstream analytics for online shops, on Spark DataFrames and Structured Streaming."""

from shoptrail.session import build_session
from shoptrail.tasks import InvalidTask, Task

__all__ = ["InvalidTask", "Task", "build_session"]
