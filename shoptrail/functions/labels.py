"""Buckets and labels used to classify sessions, areas, products and users in reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from shoptrail.functions.json_text import parse_top_level_fields


class Bucket(NamedTuple):
    """A named range with inclusive bounds; ``high`` is None if it is open-ended."""

    name: str
    low: int
    high: int | None

    def holds(self, value: Column) -> Column:
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# Session duration in seconds. Zero-duration sessions fall outside all buckets.
VISIT_LENGTH_BUCKETS = (
    Bucket("1s_3s", 1, 3),
    Bucket("4s_6s", 4, 6),
    Bucket("7s_9s", 7, 9),
    Bucket("10s_30s", 10, 30),
    Bucket("30s_60s", 31, 60),
    Bucket("1m_3m", 61, 180),
    Bucket("3m_10m", 181, 600),
    Bucket("10m_30m", 601, 1800),
    Bucket("30m", 1801, None),
)

# Session depth, measured as the number of actions.
STEP_LENGTH_BUCKETS = (
    Bucket("1_3", 1, 3),
    Bucket("4_6", 4, 6),
    Bucket("7_9", 7, 9),
    Bucket("10_30", 10, 30),
    Bucket("30_60", 31, 60),
    Bucket("60", 61, None),
)

# Areas by sales tier. Unlisted areas fall back to DEFAULT_AREA_TIER.
AREA_TIERS = {"A": ("华北", "华东"), "B": ("华南", "华中"), "C": ("西北", "西南")}
DEFAULT_AREA_TIER = "D"


def bucket_name(value: Column, buckets: Sequence[Bucket]) -> Column:
    """Return the name of the first bucket containing ``value``, or null."""
    return coalesce(*[when(bucket.holds(value), bucket.name) for bucket in buckets])


def area_level(area: Column, tiers: Mapping[str, Sequence[str]] = AREA_TIERS) -> Column:
    tier_cases = [when(area.isin(*areas), tier) for tier, areas in tiers.items()]
    return coalesce(*tier_cases, lit(DEFAULT_AREA_TIER))


def city_label(city_id: Column, city_name: Column) -> Column:
    """Format a city as ``id:name`` to disambiguate cities with the same name."""
    return concat_ws(":", city_id.cast("string"), city_name)


def seller_type(extend_info: Column) -> Column:
    """Return 'Self' if ``product_status`` is 1, else 'Third Party' (including for malformed JSON)."""
    status = parse_top_level_fields(extend_info, ["product_status"])["product_status"]
    return when(status == "1", "Self").otherwise("Third Party")


def age_band(age: Column) -> Column:
    band = (
        when(age < 20, "under_20").when(age <= 50, "20_to_50").when(age > 50, "over_50")
    )
    return band.otherwise("unknown")


def normalize_sex(sex: Column) -> Column:
    return when(sex.isin("male", "female"), sex).otherwise("unknown")
