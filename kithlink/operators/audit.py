"""Data profiling for raw adjacency matrices and the graphs built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlink.operators.graph import (
    Graph,
    degrees,
    edge_endpoints,
    edge_weight,
    matrix_cells,
)
from kithlink.schema import NODE_KEY

# HyperLogLog with 2^14 registers: 0.8% standard error, and nearly exact up to 1,000 distinct values.
_SKETCH_BITS = 14


def audit_matrix(entries: DataFrame, attribute_rows: DataFrame) -> DataFrame:
    """Check each matrix for duplicates, self-loops, asymmetry and nodes without an attribute row."""
    row, column = F.col("row_idx"), F.col("col_idx")
    pairs = entries.groupBy(
        "network",
        F.least(row, column).alias("src"),
        F.greatest(row, column).alias("dst"),
    ).agg(
        F.count("*").alias("n_rows"),
        (F.min(row) != F.max(row)).alias("is_mirrored"),
        (F.min(edge_weight()) != F.max(edge_weight())).alias("has_conflict"),
    )
    is_loop = F.col("src") == F.col("dst")
    matrix_stats = pairs.groupBy("network").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.count("*") + F.count_if("is_mirrored")).alias("n_cells"),
        F.count_if(is_loop).alias("n_loops"),
        F.count_if(~is_loop & ~F.col("is_mirrored")).alias("n_one_sided"),
        F.count_if("has_conflict").alias("n_weight_conflicts"),
    )
    missing_attribute_counts = (
        edge_endpoints(matrix_cells(entries), F.lit(False).alias("has_row"))
        .unionByName(attribute_rows.select(*NODE_KEY, F.lit(True).alias("has_row")))
        .groupBy(*NODE_KEY)
        .agg(F.max("has_row").alias("has_row"))
        .groupBy("network")
        .agg(F.count_if(~F.col("has_row")).alias("n_without_row"))
    )
    return matrix_stats.join(missing_attribute_counts, "network").withColumn(
        "is_symmetric", F.expr("n_one_sided = 0 and n_weight_conflicts = 0")
    )


def approx_graph_size(entries: DataFrame) -> DataFrame:
    """Count rows and estimate node and edge counts per network, shuffling only HLL sketches."""
    low = F.least("row_idx", "col_idx")
    high = F.greatest("row_idx", "col_idx")
    sketches = entries.groupBy("network").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(low, _SKETCH_BITS).alias("lows"),
        F.hll_sketch_agg(high, _SKETCH_BITS).alias("highs"),
        F.hll_sketch_agg(F.xxhash64(low, high), _SKETCH_BITS).alias("pairs"),
    )
    # An HLL union estimates from the registers alone, making the result independent of row order.
    return sketches.select(
        "network",
        "n_rows",
        F.hll_sketch_estimate(F.hll_union("lows", "highs")).alias("approx_nodes"),
        F.hll_sketch_estimate(F.hll_union("pairs", "pairs")).alias("approx_edges"),
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Count nodes per network and degree, with the fraction of nodes having at least that degree."""
    counts = (
        degrees(graph.edges, graph.nodes)
        .groupBy("network", "degree")
        .agg(F.count("*").alias("n_nodes"))
    )
    # A network with m edges has at most 2 * sqrt(m) + 1 distinct degrees, bounding the window size.
    network_window = Window.partitionBy("network")
    cumulative_count = F.sum("n_nodes").over(network_window.orderBy(F.desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("n_nodes").over(network_window)
    )
