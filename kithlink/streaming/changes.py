"""Maintains tables from the stream of friendship additions and removals, including late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithlink import schema
from kithlink.functions.numbers import utc_date
from kithlink.operators.changes import change_problem, invalid_changes, valid_changes
from kithlink.operators.graph import degrees, edge_endpoints, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.operators.pairs import NodeProfiles
from kithlink.plans import updates
from kithlink.schema import NODE_KEY
from kithlink.sources.folders import Table
from kithlink.sources.store import Commit, Store
from kithlink.staging import stage
from kithlink.streaming.runner import start_stream

STARTING_DEGREES = Table(
    "starting_degrees",
    "network string, node_id bigint, degree bigint",
    bucket_by=tuple(NODE_KEY),
)
DEGREES = Table(
    "degrees",
    "network string, node_id bigint, degree_before bigint, degree_now bigint",
    key=tuple(NODE_KEY),
    bucket_by=tuple(NODE_KEY),
)
POSITIVE_ROWS = Table("links", f"change_id bigint, {schema.LINKS}")
DAILY_CHANGES = Table(
    "daily_changes",
    "network string, change_day date, n_adds bigint, n_removes bigint, n_late bigint, "
    "n_people bigint",
    key=("network", "change_day"),
    bucket_by=("change_day",),
)


def track_degrees(
    changes: DataFrame,
    edges: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DEGREES`` for every node affected by a change, with ``edges`` as the baseline."""
    updates.init_edge_table(store, drop_self_loops(edges))
    if not store.folders(STARTING_DEGREES.name):
        with store.commit() as commit:
            commit.add(STARTING_DEGREES, degrees(updates.read_stored_edges(store)))

    def update_degrees(batch: DataFrame, commit: Commit) -> None:
        superseding_changes = stage(updates.get_superseding_changes(store, batch))
        endpoint_deltas = edge_endpoints(
            superseding_changes, F.expr("int(is_edge) - int(was_edge) as step")
        )
        node_deltas = Lookup(
            endpoint_deltas.groupBy(*NODE_KEY).agg(F.sum("step").alias("step")),
            NODE_KEY,
        )
        node_degrees = node_deltas.table
        for table in (STARTING_DEGREES, DEGREES):
            stored_degrees = node_deltas.attach(
                store.read(table, near=node_deltas.table), "semi"
            )
            node_degrees = node_degrees.join(stored_degrees, NODE_KEY, "left")
        initial_degree = "coalesce(degree, 0)"
        current_degree = "coalesce(degree_now, degree, 0) + step"
        commit.add(updates.PAIR_STATES, superseding_changes)
        commit.add(
            DEGREES,
            node_degrees.selectExpr(*NODE_KEY, initial_degree, current_degree).toDF(
                *DEGREES.columns
            ),
        )

    return start_stream(changes, store, update_degrees, trigger_interval)


def append_positive_rows(
    changes: DataFrame,
    nodes: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a positive training example to ``POSITIVE_ROWS`` for each added friendship."""
    profiles = NodeProfiles(nodes)

    def append_examples(batch: DataFrame, commit: Commit) -> None:
        commit.add(
            POSITIVE_ROWS, profiles.features(batch).withColumn("label", F.lit(True))
        )

    additions = (
        valid_changes(changes).filter("is_edge").select("change_id", *schema.PAIR_KEY)
    )
    return start_stream(
        additions.dropDuplicates(["change_id"]),
        store,
        append_examples,
        trigger_interval,
    )


def count_daily_changes(
    changes: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``DAILY_CHANGES`` counts per network and UTC event date.

    Each row is exploded into up to three facts: the change itself and each endpoint's activity that
    day. Facts are deduplicated across micro-batches, so all four counts are additive.
    """
    day_key = list(DAILY_CHANGES.key)
    is_valid = change_problem().isNull()
    person_ids = F.when(is_valid, F.array(F.lit(None), "src", "dst"))
    is_change = F.col("person").isNull()
    facts = (
        changes.withColumn("change_day", utc_date("changed_at"))
        .withColumn("person", F.explode_outer(person_ids))
        .withColumn("fact_id", F.when(is_change, F.col("change_id")))
        .dropDuplicates([*day_key, "person", "fact_id"])
    )

    def upsert_counts(batch: DataFrame, commit: Commit) -> None:
        is_late = F.expr("received_at > changed_at + interval 1 hour")
        count_conditions = {
            "n_adds": is_change & (F.col("op") == "add"),
            "n_removes": is_change & (F.col("op") == "remove"),
            "n_late": is_change & is_late,
            "n_people": ~is_change,
        }
        count_cols = [
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        batch_counts = batch.filter(is_valid).groupBy(*day_key).agg(*count_cols)
        combined_counts = (
            store.read(DAILY_CHANGES, near=batch)
            .join(batch_counts, day_key, "semi")
            .unionByName(batch_counts)
        )
        commit.add(updates.INVALID_CHANGES, invalid_changes(batch))
        commit.add(
            DAILY_CHANGES,
            combined_counts.groupBy(*day_key).agg(
                *[F.sum(name).alias(name) for name in count_conditions]
            ),
        )

    return start_stream(facts, store, upsert_counts, trigger_interval)
