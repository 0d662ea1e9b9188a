"""Statistics over run logs, which have ``variant``, ``network`` and ``time_ms`` columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kithlink.functions.numbers import elapsed_ms, is_finite, utc_hour
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import (
    exact_quantiles,
    rank_within,
    repeat_rows,
    top_per_group,
)
from kithlink.settings import full_parallelism

LOG_COLUMNS = ["idx", "network", "time_ms", "variant"]
RUN_KEY = ["run_id", "network", "variant"]
# The new and legacy implementations of the job.
VARIANTS = ("spark", "py")
PERCENTILES = (25, 50, 75, 95, 99)

# Kernels are truncated where their density falls below this threshold, regardless of bandwidth.
_NEGLIGIBLE_DENSITY = 1e-36
# Curve heights below this threshold are plotted as 0.
_MIN_HEIGHT = 1e-9


def union_run_logs(*logs: DataFrame) -> DataFrame:
    """Union run logs, keeping duplicate rows."""
    return reduce(DataFrame.union, [log.select(*LOG_COLUMNS) for log in logs])


def filter_timed_runs(log: DataFrame) -> DataFrame:
    """Return the runs with a finite ``time_ms``."""
    return log.filter(is_finite("time_ms"))


def mean_time(log: DataFrame) -> DataFrame:
    """Compute the number of timed runs and the mean run time per variant."""
    aggregates = F.count("*").alias("n_runs"), F.avg("time_ms").alias("mean_ms")
    return filter_timed_runs(log).groupBy("variant").agg(*aggregates)


def run_time_summary(log: DataFrame) -> DataFrame:
    """Summarize each variant: total, mean, exact median and p95, and fastest and slowest network."""
    runs = filter_timed_runs(log)
    time = F.col("time_ms")

    def first_network_by(sort_key: Column) -> Column:
        return F.min(
            F.when(F.col("network").isNotNull(), F.struct(sort_key, "network"))
        )["network"]

    per_network = runs.groupBy("variant", "network").agg(
        F.count("*").alias("n"),
        F.sum(time).alias("total"),
        F.min(time).alias("least"),
        F.max(time).alias("most"),
    )
    totals = per_network.groupBy("variant").agg(
        F.sum("n").alias("n_runs"),
        F.sum("total").alias("total_ms"),
        first_network_by(F.col("least")).alias("fastest_network"),
        first_network_by(-F.col("most")).alias("slowest_network"),
    )
    quantiles = exact_quantiles(
        runs, ["variant"], "time_ms", {"median_ms": 0.5, "p95_ms": 0.95}
    )
    return totals.join(quantiles, "variant").select(
        "variant",
        "n_runs",
        "total_ms",
        (F.col("total_ms") / F.col("n_runs")).alias("mean_ms"),
        "median_ms",
        "p95_ms",
        "fastest_network",
        "slowest_network",
    )


def approx_time_quantiles(
    log: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles per variant in one pass, with rank error up to about ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "time_ms", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        filter_timed_runs(log)
        .groupBy("variant")
        .agg(F.count("*").alias("n_runs"), quantiles.alias("time_ms"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("variant", "n_runs", F.inline(F.arrays_zip("pct", "time_ms")))
        .select("variant", "pct", "n_runs", "time_ms")
    )


def count_bins(n: int, value_range: float, iqr: float) -> int:
    """Return the bin count using the smaller of the Freedman-Diaconis and Sturges bin widths."""
    if value_range == 0:
        return 1
    width = value_range / (math.log2(n) + 1)
    if iqr > 0:
        width = min(width, 2 * iqr * n ** (-1 / 3))
    return math.ceil(value_range / width)


def time_histogram(log: DataFrame, bins: int | None = None) -> DataFrame:
    """Build a run time histogram per variant over shared equal-width bins, including empty bins."""
    runs = filter_timed_runs(log)
    time = F.col("time_ms")
    n, min_time, time_range = _extent(runs)
    if bins is None:
        q1, q3 = exact_quantiles(runs, [], "time_ms", {"q1": 0.25, "q3": 0.75}).first()
        bins = count_bins(n, time_range, q3 - q1 if n else 0.0)

    def bin_edge(bin_no: Column) -> Column:
        return min_time + bin_no * time_range / bins

    # Floating-point division can be off by one bin at a boundary, so correct against the bin edges.
    approx_bin = F.floor((time - min_time) / (time_range or 1.0) * bins)
    exact_bin = (
        approx_bin
        - (time < bin_edge(approx_bin)).cast("int")
        + (time >= bin_edge(approx_bin + 1)).cast("int")
    )
    binned_runs = runs.select(
        "variant", F.least(exact_bin, F.lit(bins - 1)).alias("bin_no"), time
    )
    all_bins = repeat_rows(runs.select("variant").distinct(), F.lit(bins), "bin_no")
    return (
        binned_runs.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("variant", "bin_no")
        .agg(
            bin_edge(F.col("bin_no")).alias("bin_low"),
            bin_edge(F.col("bin_no") + 1).alias("bin_high"),
            F.count(time).alias("n_runs"),
        )
    )


def time_density(log: DataFrame, n_points: int = 200) -> DataFrame:
    """Estimate each variant's Gaussian kernel density on a shared grid, using Scott's bandwidth."""
    runs = filter_timed_runs(log)
    time = F.col("time_ms")
    bandwidth = F.col("bandwidth")
    _, min_time, time_range = _extent(runs)
    step = (time_range or 1.0) / (n_points - 1)
    variant_stats = Lookup(
        runs.groupBy("variant")
        .agg(
            F.count("*").alias("n_runs"),
            (F.stddev_samp(time) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            (F.min(time) < F.max(time)).alias("varies"),
        )
        .filter("varies"),
        ["variant"],
    )

    def explode_grid(first: Column, last: Column) -> Column:
        bounds = F.greatest(first, F.lit(0)), F.least(last, F.lit(n_points - 1))
        return F.explode(F.sequence(*[bound.cast("int") for bound in bounds]))

    x = min_time + F.col("point_no") * time_range / (n_points - 1)
    radius = bandwidth * F.sqrt(2 * F.log1p(1 / (bandwidth * _NEGLIGIBLE_DENSITY)))
    z = (x - time) / bandwidth
    time_counts = (
        runs.groupBy("variant", time)
        .count()
        .repartition(full_parallelism(log.sparkSession), time)
    )
    kernels = (
        variant_stats.attach(time_counts)
        .withColumn(
            "point_no",
            explode_grid(
                (time - radius - min_time) / step, (time + radius - min_time) / step + 1
            ),
        )
        .withColumn("height", F.col("count") * F.exp(-z * z / 2))
    )
    full_grid = variant_stats.table.withColumn(
        "point_no", explode_grid(F.lit(0), F.lit(n_points))
    )
    density = F.sum("height") / (
        F.max("n_runs") * F.max(bandwidth) * math.sqrt(2 * math.pi)
    )
    return (
        kernels.unionByName(
            full_grid.withColumn("height", F.lit(0.0)), allowMissingColumns=True
        )
        .groupBy("variant", "point_no")
        .agg(
            x.alias("x"), F.max(bandwidth).alias("bandwidth"), density.alias("density")
        )
    )


def distribution_chart(histogram: DataFrame, density: DataFrame) -> DataFrame:
    """Combine :func:`time_histogram` bars with :func:`time_density` curves scaled to run counts."""
    scales = histogram.groupBy("variant").agg(
        F.sum("n_runs").alias("n"),
        ((F.max("bin_high") - F.min("bin_low")) / F.count("*")).alias("bin_width"),
    )
    bars = histogram.join(scales, "variant").selectExpr(
        "variant",
        "'bar'",
        "bin_no",
        "(bin_low + bin_high) / 2",
        "bin_width",
        "double(n_runs)",
    )
    height = F.expr("density * n * bin_width")
    plot_height = F.when(height >= _MIN_HEIGHT, height).otherwise(0.0)
    curves = density.join(scales, "variant").select(
        "variant", F.lit("curve"), "point_no", "x", "bin_width", plot_height
    )
    return bars.union(curves).toDF(
        "variant", "layer", "point_no", "x", "bin_width", "height"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and count of non-null, non-NaN values."""
    renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    profiles = []
    for i, field in enumerate(df.schema):
        value = F.col(f"c{i}")
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i).alias("column_no"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count(F.when(~F.isnan(value), value) if is_float else value).alias(
                    "n_filled"
                ),
            )
        )
    return renamed.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def variant_times(log: DataFrame) -> DataFrame:
    """Pivot run counts and mean run times by variant, with one row per non-null network."""
    times = {
        name: F.when(F.col("variant") == name, F.col("time_ms")) for name in VARIANTS
    }
    return (
        filter_timed_runs(log)
        .filter(F.col("network").isNotNull() & F.col("variant").isin(*VARIANTS))
        .groupBy("network")
        .agg(
            *[F.count(time).alias(f"{name}_runs") for name, time in times.items()],
            *[F.avg(time).alias(f"{name}_ms") for name, time in times.items()],
        )
    )


def variant_speedup(log: DataFrame) -> DataFrame:
    """Compute the speedup of the ``spark`` variant over the ``py`` variant for each network."""
    speedup = F.expr("case when spark_ms > 0 and py_ms > 0 then py_ms / spark_ms end")
    return variant_times(log).withColumn("speedup", speedup)


def select_networks(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter to the given networks, or return all rows if ``names`` is None."""
    return df if names is None else df.filter(F.col("network").isin(list(names)))


def compare_variants(
    log: DataFrame,
    edges: DataFrame,
    names: Sequence[str] | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Compare the variants' mean run times on the given networks (default: the ``top_n`` largest)."""
    sizes = _edge_counts(select_networks(edges, names))
    if names is not None:
        requested = F.explode(F.lit(sorted(set(names))).cast("array<string>")).alias(
            "network"
        )
        sizes = (
            log.sparkSession.range(1)
            .select(requested)
            .join(sizes, "network", "left")
            .fillna(0)
        )
        top_n = len(names)
    largest = top_per_group(
        sizes, [], [F.desc("n_edges"), "network"], top_n, "size_rank"
    )
    return largest.join(variant_times(log), "network", "left").select(
        "network", "size_rank", "n_edges", *[f"{name}_ms" for name in VARIANTS]
    )


def time_against_size(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Fit a least-squares regression of run time on edge count for each variant."""
    x, y = F.col("n_edges"), F.col("time_ms")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    points = Lookup(_edge_counts(edges), ["network"]).attach(filter_timed_runs(log))
    return points.groupBy("variant").agg(
        F.count("*").alias("n_runs"),
        F.when(x_varies, F.regr_slope(y, x)).alias("ms_per_edge"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("fixed_ms"),
        F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
    )


def match_runs(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into each run's earliest start and latest finish.

    ``state`` is "done" if both are present and in order, "open" if there is no finish, and "broken"
    otherwise. Only completed runs have a ``time_ms``. ``hour_start`` is the UTC hour of the start,
    falling back to the finish.
    """
    start = F.col("started_at")
    finish = F.col("finished_at")

    def event_time(phase: str) -> Column:
        return F.when(F.col("phase") == phase, F.col("event_at"))

    state = (
        F.when(finish >= start, "done")
        .when(finish.isNull(), "open")
        .otherwise("broken")
    )
    return (
        events.filter("phase in ('start', 'finish')")
        .groupBy(*RUN_KEY)
        .agg(
            F.min(event_time("start")).alias("started_at"),
            F.max(event_time("finish")).alias("finished_at"),
        )
        .withColumns(
            {
                "state": state,
                "time_ms": F.when(finish >= start, elapsed_ms(start, finish)),
                "hour_start": utc_hour(F.coalesce(start, finish)),
            }
        )
    )


def number_runs(runs: DataFrame) -> DataFrame:
    """Convert completed runs to a run log, indexed from 0 per variant by finish time."""
    completed = runs.filter("state = 'done'").select(*RUN_KEY, "finished_at", "time_ms")
    indexed = rank_within(
        completed, ["variant"], ["finished_at", "run_id", "network"], "idx", start=0
    )
    return indexed.select("variant", "idx", "network", "time_ms")


def hourly_runs(runs: DataFrame) -> DataFrame:
    """Compute run counts by state and the mean and maximum run time per variant and hour."""
    states = ("done", "open", "broken")
    return runs.groupBy("variant", "hour_start").agg(
        *[F.count_if(F.col("state") == state).alias(f"n_{state}") for state in states],
        F.avg("time_ms").alias("mean_ms"),
        F.max("time_ms").alias("max_ms"),
    )


def _edge_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("network").agg(F.count("*").alias("n_edges"))


def _extent(runs: DataFrame) -> tuple[int, float, float]:
    """Return the count, minimum and range of the run times."""
    n, min_time, max_time = runs.agg(
        F.count("*"), F.min("time_ms"), F.max("time_ms")
    ).first()
    return (n, min_time, max_time - min_time) if n else (0, 0.0, 0.0)
