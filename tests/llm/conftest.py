"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from shoptrail.llm.vocabulary import load_default_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return load_default_ranks()


@pytest.fixture
def no_broadcasts(settings) -> None:
    """Disable automatic broadcast joins to simulate joining large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
