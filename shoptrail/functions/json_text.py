"""Strict JSON parsing for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_array_length, lit, when

_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_top_level_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Return the named fields as a struct of strings, or null unless ``text`` is one valid JSON object."""
    schema = ", ".join(
        f"{name} string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    fields = from_json(text, schema, _STRICT_JSON_OPTIONS)
    # from_json ignores content after the first value, so wrap the input in an array to detect it.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(is_single_value & fields[_CORRUPT_RECORD_COLUMN].isNull(), fields)
