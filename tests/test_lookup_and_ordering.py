"""Tests for the skew-handling operators that spread hot keys and large groups across tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlink.operators import ordering
from kithlink.operators.lookup import Lookup
from kithlink.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import assert_rows, get_executed_plan, rows


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with partition coalescing and broadcasts disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set(ROWS_PER_TASK.key, "50")
    return session


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {"hot": rng.sample(range(-(2**60), 2**60), 900), "few": [5, 3], "one": [0]}


def create_groups_df(session, groups):
    records = [(name, value) for name, values in groups.items() for value in values]
    return session.createDataFrame(records, "name string, value bigint")


def test_small_lookup_uses_broadcast_join(spark):
    joined_df = Lookup(spark.range(10), ["id"]).attach(spark.range(10**12), "left")
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(wide_spark, how):
    facts_df = wide_spark.range(600).selectExpr(
        "if(id < 300, 1, if(id > 305, id, null)) as k"
    )
    dim_df = wide_spark.range(400).selectExpr("id as k", "-id as v")
    assert rows(Lookup(dim_df, ["k"]).attach(facts_df, how)) == rows(
        facts_df.join(dim_df, "k", how)
    )


@pytest.mark.parametrize("key", [1, None])
def test_salted_lookup_spreads_hot_key_across_partitions(wide_spark, key):
    facts_df = wide_spark.range(4000).withColumn("k", F.lit(key).cast("bigint"))
    joined_df = Lookup(wide_spark.range(9).toDF("k"), ["k"]).attach(facts_df, "left")
    partition_sizes = [
        n for _, n in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200


def test_ranks_continue_across_partitions(wide_spark, groups):
    ranked_df = ordering.rank_within(
        create_groups_df(wide_spark, groups), ["name"], [F.desc("value")], "rank"
    )
    expected = [
        (name, value, rank)
        for name, values in groups.items()
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_rows(rows(ranked_df), expected)


def test_running_totals_continue_across_partitions(wide_spark, groups):
    weighted_df = create_groups_df(wide_spark, groups).withColumn(
        "weight", F.pmod("value", F.lit(7))
    )
    totals_df = ordering.exclusive_running_sum(
        weighted_df, ["name"], ["value"], "weight", "before"
    )
    expected = [
        (name, value, value % 7, prefix_sum)
        for name, values in groups.items()
        for value, prefix_sum in zip(
            sorted(values), [0, *accumulate(v % 7 for v in sorted(values))]
        )
    ]
    assert_rows(rows(totals_df), expected)


def test_quantiles_are_exact_with_ties(wide_spark, groups):
    tied = {name: [value % 300 for value in values] for name, values in groups.items()}
    quantiles = {"least": 0, "low": 0.25, "tail": 0.953, "most": 1}
    result_df = ordering.exact_quantiles(
        create_groups_df(wide_spark, tied), ["name"], "value", quantiles
    )
    expected = [
        (name, *np.quantile(v, list(quantiles.values())).tolist())
        for name, v in tied.items()
    ]
    assert_rows(rows(result_df), expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark, groups):
    top_df = ordering.top_per_group(
        create_groups_df(spark, groups), ["name"], ["value"], 3, "rank"
    )
    assert "row_number(), 3, Partial" in get_executed_plan(top_df)


def test_rows_are_repeated_across_blocks(tight_spark):
    counts_df = tight_spark.createDataFrame(
        [(n,) for n in (0, 1, 64, 65, 200)], "n int"
    )
    expected = [(n, i) for n in (1, 64, 65, 200) for i in range(n)]
    assert_rows(rows(ordering.repeat_rows(counts_df, F.col("n"), "i")), expected)
