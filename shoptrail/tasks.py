"""Analysis task parameters: a date range, a user segment and a page flow."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

_STRING_OR_UNQUOTED_KEY = re.compile(r'("(?:\\.|[^"\\])*")|(\w+)(?=\s*:)')


class InvalidTask(ValueError):
    """Raised when task parameters fail parsing or validation."""


@dataclass(frozen=True)
class Task:
    """Analysis parameters. Bounds are inclusive, and an unset or empty filter matches everything.

    A session matches ``keywords`` if it searched for any of them, and ``category_ids`` if it
    clicked any of them. String matching is exact and case-sensitive.
    """

    start_date: str
    end_date: str
    min_age: int | None = None
    max_age: int | None = None
    sex: str | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()
    page_flow: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        _validate_date("startDate", self.start_date)
        _validate_date("endDate", self.end_date)

    @classmethod
    def from_json(cls, text: str) -> Task:
        """Parse a JSON object in which lists are comma-separated strings and "" means unset.

        Unquoted keys are accepted because they are common in hand-written configs.
        """
        try:
            fields = json.loads(
                _STRING_OR_UNQUOTED_KEY.sub(lambda m: m[1] or f'"{m[2]}"', text)
            )
        except (TypeError, ValueError) as error:
            raise InvalidTask(f"the task is not valid JSON: {error}") from error
        if not isinstance(fields, dict):
            raise InvalidTask("the task must be a JSON object")
        return cls(
            start_date=fields.get("startDate"),
            end_date=fields.get("endDate"),
            min_age=_parse_age(fields, "startAge"),
            max_age=_parse_age(fields, "endAge"),
            sex=_parse_text(fields, "sex") or None,
            professionals=_parse_csv_list(fields, "professionals"),
            cities=_parse_csv_list(fields, "cities"),
            keywords=_parse_csv_list(fields, "keywords"),
            category_ids=_ids(fields, "categoryIds", r"-?[0-9]+"),
            page_flow=_ids(fields, "targetPageFlow", r"[0-9]{1,18}"),
        )


def as_task(task: Task | str) -> Task:
    """Return ``task`` as a :class:`Task`, parsing it from JSON if needed."""
    return task if isinstance(task, Task) else Task.from_json(task)


def new_task_id() -> str:
    """Generate the unique id shared by all reports of one run."""
    return str(uuid.uuid4())


def _validate_date(name: str, value: Any) -> None:
    try:
        is_valid = date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        is_valid = False
    if not is_valid:
        raise InvalidTask(f"{name} must be a date written yyyy-MM-dd, not {value!r}")


def _parse_text(fields: dict[str, Any], name: str) -> str:
    value = fields.get(name)
    if isinstance(value, (list, dict)):
        raise InvalidTask(f"{name} must be text, not {value!r}")
    return "" if value is None else str(value)


def _parse_age(fields: dict[str, Any], name: str) -> int | None:
    text = _parse_text(fields, name)
    if text and not re.fullmatch(r"-?[0-9]{1,9}", text):
        raise InvalidTask(f"{name} must be a whole number, not {text!r}")
    return int(text) if text else None


def _parse_csv_list(fields: dict[str, Any], name: str) -> tuple[str, ...]:
    return tuple(item for item in _parse_text(fields, name).split(",") if item)


def _ids(fields: dict[str, Any], name: str, pattern: str) -> tuple[int, ...]:
    items = _parse_csv_list(fields, name)
    if not all(
        re.fullmatch(pattern, item) and -(2**63) <= int(item) < 2**63 for item in items
    ):
        raise InvalidTask(f"{name} must list ids, not {fields[name]!r}")
    return tuple(int(item) for item in items)


# Analysis to run when the caller does not specify one.
DEFAULT_TASK = Task(
    start_date="2020-10-01",
    end_date="2020-12-30",
    min_age=20,
    max_age=50,
    page_flow=(1, 2, 3, 4, 5, 6, 7),
)

# Segment to export when the caller does not specify one.
EXPORT_TASK = replace(DEFAULT_TASK, category_ids=(12, 49, 86))
