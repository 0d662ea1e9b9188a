"""The nine attribute features of a pair of nodes. All are symmetric and never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_unknown(value: Column | str) -> Column:
    """Replace null with 0, the code for an unknown attribute value."""
    return F.coalesce(value, F.lit(0))


def unknown_to_null(value: Column) -> Column:
    """Replace 0, the code for an unknown attribute value, with null."""
    return F.when(value != 0, value)


def filled_year(year: Column, mean_year: Column) -> Column:
    """Impute an unknown year with the network's unrounded mean year, falling back to 0."""
    return F.coalesce(unknown_to_null(year).cast("double"), mean_year, F.lit(0.0))


def same_known(a: Column, b: Column) -> Column:
    """Return 1 if both values are known and equal, else 0."""
    return F.when((a == b) & (a != 0), 1).otherwise(0)


def is_same_year(a: Column, b: Column) -> Column:
    """Return 1 if two imputed years are equal, else 0. Two unknown years therefore match."""
    return (a == b).cast("int")


def year_diff(a: Column, b: Column) -> Column:
    """Return the floored absolute difference of two imputed years. Unequal years can give 0."""
    return F.floor(F.abs(a - b))


def code_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """Return two attribute codes as (min, max), treating unknown as 0."""
    a, b = null_to_unknown(a), null_to_unknown(b)
    return F.least(a, b), F.greatest(a, b)


def attribute_features() -> dict[str, Column]:
    """Return features by name. Requires ``mean_year`` and ``src_``/``dst_`` attribute columns."""

    def get_endpoint_cols(attribute: str) -> tuple[Column, Column]:
        return F.col(f"src_{attribute}"), F.col(f"dst_{attribute}")

    years = [
        filled_year(year, F.col("mean_year")) for year in get_endpoint_cols("year")
    ]
    min_school, max_school = code_pair(*get_endpoint_cols("high_school"))
    min_major, max_major = code_pair(*get_endpoint_cols("major_index"))
    return {
        "is_dorm": same_known(*get_endpoint_cols("dorm")),
        "is_year": is_same_year(*years),
        "year_diff": year_diff(*years),
        "from_high_school": min_school,
        "to_high_school": max_school,
        "from_major": min_major,
        "to_major": max_major,
        "is_faculty": same_known(*get_endpoint_cols("student_fac")),
        "is_gender": same_known(*get_endpoint_cols("gender")),
    }
