"""Validation, column expansion and imputation of the seven node attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.functions.features import filled_year, unknown_to_null, null_to_unknown
from kithlink.operators.lookup import Lookup
from kithlink.schema import ATTRIBUTES, NODE_KEY

N_ATTRIBUTES = len(ATTRIBUTES)


def validate_attribute_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the nodes whose ``attrs`` array is missing, has the wrong length or contains nulls.

    With ``strict``, a missing or wrong-length array raises ``ValueError`` for the first such row.
    """
    width = F.array_size("attrs")
    n_null = F.coalesce(width - F.array_size(F.array_compact("attrs")), F.lit(0))
    problem = (
        F.when(width.isNull(), "no_list")
        .when(width < N_ATTRIBUTES, "too_short")
        .when(width > N_ATTRIBUTES, "too_long")
        .when(n_null > 0, "null_value")
    )
    invalid_rows = (
        df.select(
            *NODE_KEY,
            width.alias("width"),
            n_null.alias("n_null"),
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
        .distinct()
    )
    if strict and (
        row := invalid_rows.filter("problem != 'null_value'").orderBy(*NODE_KEY).first()
    ):
        raise ValueError(
            f"Attribute row {row.node_id} of network {row.network!r} "
            f"has width {row.width or 0}, not {N_ATTRIBUTES}"
        )
    return invalid_rows


def attributes_to_columns(df: DataFrame) -> DataFrame:
    """Split ``attrs`` into named columns, all null if its length is not seven. Keeps duplicates."""
    valid_attrs = F.when(F.array_size("attrs") == N_ATTRIBUTES, F.col("attrs"))
    return df.select(
        *NODE_KEY,
        *[F.get(valid_attrs, i).alias(name) for i, name in enumerate(ATTRIBUTES)],
    )


def deduplicate_nodes(df: DataFrame) -> DataFrame:
    """One row per node, from rows that are copies of each other or have no attributes."""
    return df.groupBy(*NODE_KEY).agg(*[F.max(name).alias(name) for name in ATTRIBUTES])


def expand_attributes(df: DataFrame) -> DataFrame:
    """Return one row of attribute columns per node whose ``attrs`` array has seven elements."""
    return deduplicate_nodes(
        attributes_to_columns(df.filter(F.array_size("attrs") == N_ATTRIBUTES))
    )


def attribute_partition(nodes: DataFrame, *names: str) -> DataFrame:
    """Unpivot the named attributes (all by default) into ``attribute`` and ``attr_value``."""
    unknown = [name for name in names if name not in ATTRIBUTES]
    if unknown:
        raise KeyError(
            f"Unknown attribute {unknown[0]!r}; choose from {', '.join(ATTRIBUTES)}"
        )
    return nodes.unpivot(NODE_KEY, list(names or ATTRIBUTES), "attribute", "attr_value")


def mean_known_year() -> Column:
    """Build the ``mean_year`` aggregate: the mean of the known years, or null if there are none."""
    return F.avg(unknown_to_null(F.col("year"))).alias("mean_year")


def mean_year(nodes: DataFrame) -> DataFrame:
    """Compute the mean known year per network."""
    return nodes.groupBy("network").agg(mean_known_year())


def impute_year(nodes: DataFrame) -> DataFrame:
    """Return each node's year, imputing unknown values with the network's unrounded mean."""
    means = Lookup(mean_year(nodes), ["network"])
    return means.attach(nodes).select(
        *NODE_KEY,
        filled_year(F.col("year"), F.col("mean_year")).alias("filled_year"),
        (null_to_unknown("year") == 0).alias("was_imputed"),
    )


def attribute_coverage(nodes: DataFrame) -> DataFrame:
    """Compute completeness, cardinality and the most frequent value per network and attribute."""
    value = unknown_to_null(F.col("attr_value"))
    counts = (
        attribute_partition(nodes)
        .groupBy("network", "attribute", value.alias("value"))
        .agg(F.count("*").alias("n"))
    )
    is_known = F.col("value").isNotNull()
    n_known = F.when(is_known, F.col("n")).otherwise(0)
    most_frequent = F.min(F.when(is_known, F.struct(-F.col("n"), "value")))
    return counts.groupBy("network", "attribute").agg(
        F.sum("n").alias("n_nodes"),
        F.sum(n_known).alias("n_known"),
        (F.sum(n_known) / F.sum("n")).alias("known_share"),
        F.count("value").alias("n_values"),
        most_frequent["value"].alias("top_value"),
        F.max(n_known).alias("top_count"),
    )
