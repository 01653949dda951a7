"""Parse and format space-delimited ad feed lines: ``millis province city user_id ad_id``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    get,
    left,
    lit,
    regexp_extract,
    size,
    split,
    timestamp_millis,
    unix_millis,
    when,
)

from shoptrail.functions.lists import ID_PATTERN

_MILLIS_PATTERN = "[0-9]{1,13}"
_FIELD_PATTERNS = (_MILLIS_PATTERN, "[^ ]+", "[^ ]+", ID_PATTERN, ID_PATTERN)


def is_valid_click(line: Column) -> Column:
    """Return whether the line is a well-formed click record; never null."""
    return line.isNotNull() & _is_full_match(line, " ".join(_FIELD_PATTERNS))


def parse_click_fields(line: Column) -> dict[str, Column]:
    """Parse a line validated by :func:`is_valid_click` into typed columns."""
    millis, province, city, user_id, ad_id = _split_fields(line)
    # Use try_cast and truncate to 13 digits so filters pushed ahead of validation cannot fail.
    return {
        "click_time": timestamp_millis(left(millis, lit(13)).try_cast("long")),
        "province": province,
        "city": city,
        "user_id": user_id.try_cast("long"),
        "ad_id": ad_id.try_cast("long"),
    }


def reject_reason(line: Column) -> Column:
    """Return the first validation check the line fails, or null for a valid click."""
    parts = split(line, " ")
    millis, _, _, user_id, ad_id = _split_fields(line)
    return (
        when(line.isNull() | (line == ""), "empty")
        .when(size(parts) != len(_FIELD_PATTERNS), "field_count")
        .when(array_contains(parts, ""), "empty_field")
        .when(~_is_full_match(millis, _MILLIS_PATTERN), "bad_time")
        .when(~_is_full_match(user_id, ID_PATTERN), "bad_user")
        .when(~_is_full_match(ad_id, ID_PATTERN), "bad_ad")
    )


def extract_user_id(line: Column) -> Column:
    """Return the user ID from a possibly malformed line, or null. Tabs also act as delimiters."""
    pattern = rf"\A(?:[^ \t]*+[ \t]){{3}}({ID_PATTERN})(?:[ \t]|\z)"
    return regexp_extract(line, pattern, 1).try_cast("long")


def format_click_line() -> Column:
    """Serialize the columns produced by :func:`parse_click_fields` into a feed line."""
    fields = [
        unix_millis("click_time"),
        *map(col, ("province", "city", "user_id", "ad_id")),
    ]
    return concat_ws(" ", *[field.cast("string") for field in fields])


def _split_fields(line: Column) -> list[Column]:
    parts = split(line, " ")
    return [get(parts, position) for position in range(len(_FIELD_PATTERNS))]


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
