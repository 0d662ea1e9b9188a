"""Monitors runs from a stream of start and finish events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithlink.operators.lookup import Lookup
from kithlink.operators.run_times import RUN_KEY, hourly_runs, match_runs
from kithlink.plans.reports import RUN_FIELDS
from kithlink.sources.folders import Table
from kithlink.sources.store import Commit, Store
from kithlink.staging import stage
from kithlink.streaming.runner import start_stream

RUNS = Table(
    "runs",
    f"{RUN_FIELDS}, time_ms double, hour_start timestamp",
    key=tuple(RUN_KEY),
    bucket_by=tuple(RUN_KEY),
)
# The same runs, indexed by hour. A run that moves to another hour leaves a tombstone (has_moved).
RUNS_BY_HOUR = Table(
    "runs_by_hour",
    f"{RUNS.schema}, has_moved boolean",
    key=(*RUN_KEY, "hour_start"),
    bucket_by=("hour_start",),
)
HOURLY_RUNS = Table(
    "hourly_runs",
    "variant string, hour_start timestamp, n_done bigint, n_open bigint, n_broken bigint, "
    "mean_ms double, max_ms double",
    key=("variant", "hour_start"),
)


def monitor_runs(
    events: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each run's state and recompute statistics for the hours affected by each batch.

    A late start event can move a run to another hour, so its previous hour is recomputed as well.
    """
    hour_key = list(HOURLY_RUNS.key)

    def update_hourly_stats(changed_runs: DataFrame, commit: Commit) -> None:
        previous_runs = store.read(RUNS, near=changed_runs).join(
            changed_runs, RUN_KEY, "semi"
        )
        moved_runs = previous_runs.join(changed_runs, list(RUNS_BY_HOUR.key), "anti")
        index_updates = stage(
            changed_runs.withColumn("has_moved", F.lit(False)).unionByName(
                moved_runs.withColumn("has_moved", F.lit(True))
            )
        )
        affected_hours = Lookup(index_updates.select(*hour_key).distinct(), hour_key)
        stored_runs = affected_hours.attach(
            store.read(RUNS_BY_HOUR, near=affected_hours.table), "semi"
        )
        current_runs = (
            stored_runs.join(changed_runs, RUN_KEY, "anti")
            .unionByName(index_updates)
            .filter("not has_moved")
        )
        commit.add(RUNS, changed_runs)
        commit.add(RUNS_BY_HOUR, index_updates)
        # Add a placeholder row per hour so that hours with no remaining runs are overwritten too.
        padded_runs = current_runs.unionByName(
            affected_hours.table, allowMissingColumns=True
        )
        commit.add(HOURLY_RUNS, hourly_runs(padded_runs))

    return start_stream(
        match_runs(events),
        store,
        update_hourly_stats,
        trigger_interval,
        output_mode="update",
    )


def read_hourly_stats(store: Store) -> DataFrame:
    """Return the statistics for hours with at least one run."""
    return store.read(HOURLY_RUNS).filter("n_done + n_open + n_broken > 0")
