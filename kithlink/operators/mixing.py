"""Attribute mixing and homophily. Node pairs are counted from group sizes, never enumerated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.functions.features import filled_year, unknown_to_null
from kithlink.functions.numbers import n_pairs
from kithlink.operators.attributes import mean_year
from kithlink.operators.graph import Graph, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import top_per_group
from kithlink.schema import ATTRIBUTES, NODE_KEY
from kithlink.staging import stage

VOTED_ATTRIBUTES = ("major_index", "dorm", "year", "high_school")

_ATTRIBUTE_OF_FLAG = {
    "is_dorm": "dorm",
    "is_year": "year",
    "is_faculty": "student_fac",
    "is_gender": "gender",
}


def feature_link_rates(graph: Graph) -> DataFrame:
    """Compute the fraction of node pairs that are linked, per network and match pattern."""
    nodes = stage(graph.nodes.select(*NODE_KEY, *_ATTRIBUTE_OF_FLAG.values()))
    features = {
        flag: unknown_to_null(F.col(name)) for flag, name in _ATTRIBUTE_OF_FLAG.items()
    }
    features["is_year"] = filled_year(F.col("year"), F.col("mean_year"))
    imputed = Lookup(mean_year(nodes), ["network"]).attach(nodes).withColumns(features)
    return _with_link_rate(
        match_patterns(imputed.select(*NODE_KEY, *features), graph.edges)
    )


def match_patterns(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and ``n_edges`` per network and combination of 0/1 attribute match flags.

    Group sizes give the number of pairs that match on at least a given set of columns; nulls never
    match. Inclusion-exclusion then gives the number that match on exactly that set.
    """
    attrs = [name for name in nodes.columns if name not in NODE_KEY]
    # Encode each set of columns as a bitmask, with the first column in the highest bit.
    bits = {name: 1 << i for i, name in enumerate(reversed(attrs))}
    full_mask = sum(bits.values())
    node_lookup = Lookup(nodes, NODE_KEY)

    def explode_masks(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(full_mask))).alias(name)

    def has_bit(mask_col: str, name: str) -> Column:
        return F.col(mask_col).bitwiseAND(bits[name]) != 0

    masked_values = {
        name: F.when(has_bit("shared", name), F.col(name)).otherwise(0)
        for name in attrs
    }
    groups = (
        node_lookup.table.groupBy("network", *attrs)
        .count()
        .select("*", explode_masks("shared"))
        .withColumns(masked_values)
        .dropna(subset=attrs)
        .groupBy("network", "shared", *attrs)
        .agg(n_pairs(F.sum("count")).alias("n_pairs"))
    )
    sign = 1 - 2 * (F.bit_count(F.col("shared") - F.col("matched")) % 2)
    pair_counts = (
        groups.groupBy("network", "shared")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .select("*", explode_masks("matched"))
        .filter("matched & shared = matched")
        .select("network", "matched", (sign * F.col("n_pairs")).alias("n_pairs"))
    )
    match_mask = sum(
        F.when(_src(name) == _dst(name), bit).otherwise(0) for name, bit in bits.items()
    )
    edges = node_lookup.attach_ends(drop_self_loops(edges)).select(
        "network", match_mask.alias("matched"), F.lit(True).alias("is_edge")
    )
    flags = [has_bit("matched", name).cast("int").alias(name) for name in attrs]
    return (
        pair_counts.unionByName(edges, allowMissingColumns=True)
        .groupBy("network", *flags)
        .agg(F.sum("n_pairs").alias("n_pairs"), F.count("is_edge").alias("n_edges"))
        .filter("n_pairs > 0")
    )


def year_mixing(graph: Graph) -> DataFrame:
    """Compute link rates within and between the known year groups of each network."""
    years = Lookup(graph.nodes.filter("year != 0").select(*NODE_KEY, "year"), NODE_KEY)
    group_sizes = years.table.groupBy("network", "year").count()
    n_low, n_high = F.col("n_low"), F.col("n_high")
    pair_count = F.when(
        F.col("low_year") == F.col("high_year"), n_pairs(n_low)
    ).otherwise(n_low * n_high)
    # The self-join yields one row per pair of year groups; individual nodes are never paired.
    year_pairs = (
        group_sizes.toDF("network", "low_year", "n_low")
        .join(group_sizes.toDF("network", "high_year", "n_high"), "network")
        .filter("low_year <= high_year")
        .select("network", "low_year", "high_year", pair_count.alias("n_pairs"))
    )
    edge_counts = (
        years.attach_ends(drop_self_loops(graph.edges))
        .groupBy(
            "network",
            F.least("src_year", "dst_year").alias("low_year"),
            F.greatest("src_year", "dst_year").alias("high_year"),
        )
        .agg(F.count("*").alias("n_edges"))
    )
    joined = year_pairs.join(edge_counts, ["network", "low_year", "high_year"], "left")
    return _with_link_rate(joined.fillna(0, ["n_edges"]))


def attribute_homophily(graph: Graph) -> DataFrame:
    """Compute assortativity per network and attribute, using edges with both values known."""
    endpoints = _unpivot_endpoint_attributes(
        _edges_with_attributes(graph, ATTRIBUTES), ATTRIBUTES
    )
    value_counts = (
        endpoints.filter("own != 0 and other != 0")
        .groupBy("network", "attribute_no", "own")
        .agg(
            F.count("*").alias("n_ends"),
            F.count_if(F.expr("own = other")).alias("n_same"),
        )
    )
    n_endpoints = F.col("n_ends").cast("double")
    expected = F.sum(n_endpoints * n_endpoints) / (
        F.sum(n_endpoints) * F.sum(n_endpoints)
    )
    observed = F.sum("n_same") / F.sum(n_endpoints)
    return value_counts.groupBy("network", _attribute_name(ATTRIBUTES)).agg(
        F.shiftright(F.sum("n_ends"), 1).alias("n_edges"),
        F.shiftright(F.sum("n_same"), 1).alias("n_same"),
        expected.alias("expected_share"),
        F.try_divide(observed - expected, 1 - expected).alias("assortativity"),
    )


def high_school_ties(graph: Graph, top_k: int = 5) -> DataFrame:
    """Return each high school's ``top_k`` other schools by edge count, across all networks."""
    schools = Lookup(
        graph.nodes.filter("high_school != 0").select(*NODE_KEY, "high_school"),
        NODE_KEY,
    )
    src = _src("high_school")
    dst = _dst("high_school")
    both_directions = [
        F.struct(F.col(own).alias("high_school"), F.col(other).alias("other_school"))
        for own, other in (("low", "high"), ("high", "low"))
    ]
    ties = (
        schools.attach_ends(graph.edges)
        .filter(src != dst)
        .groupBy(F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high"))
        .agg(
            F.count("*").alias("n_edges"),
            F.count_distinct("network").alias("n_networks"),
        )
        .select(F.inline(F.array(*both_directions)), "n_edges", "n_networks")
    )
    order_by = [F.desc("n_edges"), "other_school"]
    return top_per_group(ties, ["high_school"], order_by, top_k, "tie_rank").select(
        "high_school", "tie_rank", "other_school", "n_edges", "n_networks"
    )


def neighbor_vote(
    graph: Graph, attributes: Sequence[str] = VOTED_ATTRIBUTES
) -> DataFrame:
    """Infer each unknown node attribute as the most frequent known value among its neighbours."""
    vote_counts = (
        _unpivot_endpoint_attributes(
            _edges_with_attributes(graph, attributes), attributes
        )
        .filter("coalesce(own, 0) = 0 and other != 0")
        .groupBy(*NODE_KEY, "attribute_no", "other")
        .count()
    )
    return vote_counts.groupBy(*NODE_KEY, _attribute_name(attributes)).agg(
        F.min(F.struct(-F.col("count"), "other"))["other"].alias("voted_value"),
        F.max("count").alias("n_votes"),
        F.sum("count").alias("n_voters"),
    )


def _src(name: str) -> Column:
    return F.col(f"src_{name}")


def _dst(name: str) -> Column:
    return F.col(f"dst_{name}")


def _with_link_rate(counts: DataFrame) -> DataFrame:
    rate = F.col("n_edges") / F.col("n_pairs")
    return counts.filter("n_pairs > 0").withColumn("link_rate", rate)


def _edges_with_attributes(graph: Graph, attributes: Sequence[str]) -> DataFrame:
    node_lookup = Lookup(graph.nodes.select(*NODE_KEY, *attributes), NODE_KEY)
    return node_lookup.attach_ends(drop_self_loops(graph.edges), "left")


def _unpivot_endpoint_attributes(
    edges: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per edge endpoint and attribute.

    ``own`` holds the endpoint's value and ``other`` holds the opposite endpoint's.
    """
    structs = [
        F.struct(
            F.col(endpoint).alias("node_id"),
            F.lit(i).alias("attribute_no"),
            F.col(f"{endpoint}_{name}").alias("own"),
            F.col(f"{opposite}_{name}").alias("other"),
        )
        for i, name in enumerate(attributes)
        for endpoint, opposite in (("src", "dst"), ("dst", "src"))
    ]
    return edges.select("network", F.inline(F.array(*structs)))


def _attribute_name(attributes: Sequence[str]) -> Column:
    return F.get(F.lit(list(attributes)), F.col("attribute_no")).alias("attribute")
