"""Arithmetic on counts, measurements and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite. Null input gives null."""
    return F.abs(value) < float("inf")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, even beyond the precision of a double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def n_pairs(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` items."""
    return F.shiftright(n * (n - 1), 1)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds between two timestamps, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1000.0


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(timestamp), _HOUR_MICROS) * _HOUR_MICROS
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), 24 * _HOUR_MICROS).cast("int")
    )
