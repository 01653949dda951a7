"""UTC time arithmetic that gives the same answers in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# yyyy-MM-dd, and yyyy-MM-dd H:mm:ss with one or two hour digits.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d\z"


def is_valid_timestamp(text: Column) -> Column:
    """Whether ``text`` is a real time written yyyy-MM-dd H:mm:ss; never null."""
    return text.rlike(_TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_timestamp(text: Column) -> Column:
    """The instant named by ``text``, which has passed :func:`is_time`."""
    since_epoch = text.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("long"))


def parse_date(text: Column) -> Column:
    """The date written yyyy-MM-dd in ``text``, or null."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def period_index(time: Column | str, seconds: int) -> Column:
    """Which period of the given length holds ``time``, counting from the epoch."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """The start of the epoch-aligned period that holds ``time``."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return timestamp_millis(unix_millis(time) + seconds * 1000)


def interval_seconds(text: str) -> Column:
    """The length of an interval such as ``3 days``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + lit(text).cast("interval") - epoch).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    return unix_millis(end) - unix_millis(start)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def day_text(time: Column | str) -> Column:
    """The day as yyyy-MM-dd."""
    return utc_date(time).cast("string")


def hour_of(time: Column | str) -> Column:
    return pmod(period_index(time, SECONDS_PER_HOUR), 24).cast("int")


def minute_of(time: Column | str) -> Column:
    return pmod(period_index(time, SECONDS_PER_MINUTE), 60).cast("int")


def second_of(time: Column | str) -> Column:
    return pmod(unix_seconds(time), 60).cast("int")


def pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def format_timestamp(time: Column | str) -> Column:
    """The time as yyyy-MM-dd HH:mm:ss."""
    clock = [pad_two_digits(part(time)) for part in (hour_of, minute_of, second_of)]
    return concat(day_text(time), lit(" "), concat_ws(":", *clock))


def reporting_keys(time: Column | str) -> dict[str, Column]:
    """The keys that reports are filed under: yyyyMMddHHmm, yyyyMMdd, yyyy-MM-dd, yyyy-MM-dd_HH."""
    day = day_text(time)
    hour = pad_two_digits(hour_of(time))
    date_key = replace(day, lit("-"))
    return {
        "minute_key": concat(date_key, hour, pad_two_digits(minute_of(time))),
        "date_key": date_key,
        "day_text": day,
        "date_hour": concat(day, lit("_"), hour),
    }
