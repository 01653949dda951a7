"""Parse and format the comma-separated lists used in raw tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    collect_set,
    lit,
    regexp_extract_all,
    sort_array,
    split,
)

# An ID is 1 to 18 ASCII digits, so it always fits in a bigint.
ID_PATTERN = "[0-9]{1,18}"
_ID_ELEMENT_PATTERN = f"(?<![^,]){ID_PATTERN}(?![^,])"


def parse_ids(text: Column | str) -> Column:
    """Parse IDs, preserving order and duplicates. Empty and invalid elements are dropped."""
    return regexp_extract_all(text, lit(_ID_ELEMENT_PATTERN), 0).cast("array<bigint>")


def has_invalid_ids(text: Column) -> Column:
    """Return whether any non-empty element is not a valid ID; never null."""
    return text.isNotNull() & text.rlike("[^0-9,]|[0-9]{19}")


def parse_words(text: Column | str) -> Column:
    """Split into non-empty elements without trimming. Null input yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), ","), "")


def has_items(items: Column | str) -> Column:
    """Return whether an array is neither null nor empty."""
    return coalesce(array_size(items), lit(0)) > 0


def join_items(items: Column, separator: str = ",") -> Column:
    return array_join(items.cast("array<string>"), separator)


def concat_distinct(value: Column | str) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string; '' if there are none."""
    return join_items(sort_array(collect_set(value)))
