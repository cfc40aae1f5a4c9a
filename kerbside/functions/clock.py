"""Calendar arithmetic on epoch milliseconds that ignores the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    dayofmonth,
    expr,
    lit,
    month,
    weekday,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
YEAR_10000_MS = 253_402_300_800_000
_MAX_TIMESTAMP_MS = 9 * 10**15

HOUR_PARTS = ("metric_year", "metric_month", "metric_day", "metric_hour")


def floor_div_sql(dividend: str, divisor: str | int) -> str:
    """Exact integer division by a positive divisor, towards minus infinity."""
    return f"(({dividend}) div ({divisor}) - IF(({dividend}) % ({divisor}) < 0, 1, 0))"


def period_index(ms: str, length_ms: int) -> Column:
    """The number of whole periods of ``length_ms`` since the epoch."""
    return expr(floor_div_sql(ms, length_ms))


def utc_date(ms: str) -> Column:
    return expr(f"date_from_unix_date(try_cast({floor_div_sql(ms, DAY_MS)} AS INT))")


def utc_hour(ms: str) -> Column:
    return expr(f"int(pmod({ms}, {DAY_MS}) div {HOUR_MS})")


def is_weekend(ms: str) -> Column:
    return weekday(utc_date(ms)) >= 5


def week_start(ms: str) -> Column:
    """The UTC date of the Monday that opens the week."""
    date = utc_date(ms)
    return date_sub(date, weekday(date))


def utc_hour_parts(ms: str) -> list[Column]:
    """UTC year, month, day and hour, named as in ``HOUR_PARTS``."""
    date = utc_date(ms)
    parts = (year(date), month(date), dayofmonth(date), utc_hour(ms))
    return [part.alias(name) for part, name in zip(parts, HOUR_PARTS)]


def to_local_timestamp(ms: str, zone: str) -> Column:
    """What a clock in ``zone`` showed, as a timestamp without zone; null beyond that type's range."""
    utc = expr(
        f"""CASE WHEN {ms} BETWEEN -{_MAX_TIMESTAMP_MS} AND {_MAX_TIMESTAMP_MS}
            THEN timestampadd(MILLISECOND, {ms}, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"""
    )
    return convert_timezone(lit("UTC"), lit(zone), utc)


def landed_late(ms: str, delay_ms: int) -> Column:
    """Whether ``landed_at`` is more than ``delay_ms`` after ``ms``, to the microsecond."""
    return expr(f"{ms} <= unix_millis(landed_at - INTERVAL 1 MICROSECOND) - {delay_ms}")


def landed_within(ms: str, delay_ms: int) -> Column:
    """Whether ``landed_at`` is zero to ``delay_ms`` after ``ms``; false if ``ms`` is null."""
    return expr(f"{ms} IS NOT NULL AND {ms} <= unix_millis(landed_at)") & ~landed_late(
        ms, delay_ms
    )
