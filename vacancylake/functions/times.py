"""ISO 8601 parsing and UTC date truncation. All functions are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    split,
    timestamp_micros,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from vacancylake.functions.columns import let

_SECONDS_PER_DAY = 86_400

_HOURS = "[01][0-9]|2[0-3]"
_MINUTES_OR_SECONDS = "[0-5][0-9]"
_ISO_8601 = (
    "^(?!0000)(?<year>[0-9]{4})(?<dash>-?)(?<month>[0-9]{2})\\k<dash>(?<day>[0-9]{2})"
    f"(?:[T ](?<hour>{_HOURS})"
    f"(?:(?<colon>:?)(?<minute>{_MINUTES_OR_SECONDS})(?:\\k<colon>(?<second>{_MINUTES_OR_SECONDS}))?)?"
    "(?:[.,](?<fraction>[0-9]+))?"
    f"(?:Z|(?<sign>[+-])(?<zoneHour>{_HOURS})(?::?(?<zoneMinute>{_MINUTES_OR_SECONDS}))?)?"
    ")?\\z"
)
# Zero padding makes every omitted component parse as 0.
_ISO_PARTS = (
    "${year}-${month}-${day} 0${hour} 0${minute} 0${second} "
    "${sign}0${zoneHour} ${sign}0${zoneMinute} ${fraction}000000"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime in basic or extended format. Return null for any other input.

    The time defaults to midnight and the offset to UTC. Spark's built-in cast is unsuitable because
    it accepts `2026-4` and rejects `20260401`.
    """

    def build_timestamp(parts: Column) -> Column:
        epoch_day = unix_date(parts[0].try_cast("date")).cast("bigint")
        hour, minute, second, zone_hour, zone_minute = (
            parts[index].cast("int") for index in range(1, 6)
        )
        epoch_seconds = (
            epoch_day * _SECONDS_PER_DAY
            + (hour - zone_hour) * 3600
            + (minute - zone_minute) * 60
            + second
        )
        return timestamp_micros(
            epoch_seconds * 1_000_000 + parts[6].substr(1, 6).cast("int")
        )

    parts = split(regexp_replace(text, _ISO_8601, _ISO_PARTS), " ")
    return when(text.rlike(_ISO_8601), let(parts, build_timestamp))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def vacancy_month() -> Column:
    """Return the first day of the UTC month of `published_at`, falling back to `collected_at` if null."""
    return trunc(utc_day(coalesce("published_at", "collected_at")), "month")


def is_during_month(timestamp_col: str, month_start: date) -> Column:
    """Check whether a timestamp is in the UTC month of `month_start`. Supports Parquet predicate pushdown."""
    start = datetime.combine(month_start, time(), UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col(timestamp_col) >= lit(start)) & (col(timestamp_col) < lit(end))


def is_in_month(month_start: date) -> Column:
    """Check whether `vacancy_month` equals `month_start`. Supports Parquet predicate pushdown."""
    published, collected = (
        is_during_month(name, month_start) for name in ("published_at", "collected_at")
    )
    return published | (col("published_at").isNull() & collected)


def month_label(month_start: Column | str) -> Column:
    """Format a month as YYYY-MM."""
    return date_format(month_start, "yyyy-MM")


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return `timestamp` as a literal, treating naive datetimes as UTC. `None` defaults to the time of this call."""
    timestamp = timestamp or datetime.now(UTC)
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))
