"""Parsing and formatting of file names, numbers and lines for the text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for an unsigned integer (a count or id) and a decimal with optional sign and exponent.
NUMBER = "[0-9]{1,18}"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse the text as a bigint, or return null if it does not match ``NUMBER``."""
    return F.when(matches(text, NUMBER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse the text as a double, or return null if it does not match ``DECIMAL``."""
    return F.when(matches(text, DECIMAL), text.try_cast("double"))


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def network_name(path: Column | str) -> Column:
    """Extract the network name: the file name up to the first dot, which may be empty."""
    return F.substring_index(file_name(path), ".", 1)


def plain_decimal(value: Column) -> Column:
    """Format a finite double in its shortest fixed-point form with a fraction: 1.0, 0.00005."""
    value_str = value.cast("string")
    is_plain = ~value_str.contains("E") & (F.length(value_str) <= 16)
    return F.when(is_plain, value_str).otherwise(
        F.transform(F.array(_shortest_scientific(value)), _expand_scientific)[0]
    )


def _shortest_scientific(value: Column) -> Column:
    """Format in scientific notation with the fewest significant digits (15-17) that round-trip."""
    candidates = F.array(
        *[F.format_string(f"%.{places}e", value) for places in (14, 15, 16)]
    )
    return F.get(F.filter(candidates, lambda text: text.try_cast("double") == value), 0)


def _expand_scientific(scientific: Column) -> Column:
    sign = F.when(scientific.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(scientific, r"e.*|[-.]", "")
    point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - point_pos), digits, F.repeat(F.lit("0"), point_pos)
    )
    fixed_point = F.overlay(
        padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, F.lit(0)
    )
    return F.concat(sign, F.regexp_replace(fixed_point, r"(\.[0-9]+?)0*\z", "$1"))
