"""DuckDB reference SQL that defines the expected results of the run-log queries."""

from kithlink.queries.inputs_sql import DECODED_GRAPH, MATCHED_RUNS

_TIMED = "timed AS (FROM run_log WHERE isfinite(time_ms))"

_EDGE_COUNTS = (
    "edge_counts AS (SELECT network, count(*) AS n_edges FROM edges GROUP BY network)"
)

_VARIANT_TIMES = """
variant_times AS (
    SELECT network,
        count(*) FILTER (variant = 'spark') AS spark_runs,
        count(*) FILTER (variant = 'py') AS py_runs,
        avg(time_ms) FILTER (variant = 'spark') AS spark_ms,
        avg(time_ms) FILTER (variant = 'py') AS py_ms
    FROM timed WHERE network IS NOT NULL AND variant IN ('spark', 'py') GROUP BY network)"""

_LOG_LINES = r"""
files AS (
    SELECT *, CASE string_split(file_path, '/')[-1]
        WHEN 'results.csv' THEN 'spark' WHEN 'results-old.csv' THEN 'py' END AS variant
    FROM timing_files WHERE variant IS NOT NULL),
texts AS (
    SELECT file_path, variant,
        regexp_replace(unnest(string_split(content, chr(10))[2:]), '\r$', '') AS text
    FROM files),
fields AS (
    SELECT *, regexp_extract(text,
        '^([0-9]{1,18}),("(?:[^"]|"")*"|[^,"][^,]*|)'
        '(?:,((?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)?))?$',
        ['idx', 'name', 'time']) AS f
    FROM texts WHERE text <> ''),
lines AS (
    SELECT file_path, variant, try_cast(f.idx AS BIGINT) AS idx,
        nullif(CASE WHEN f.name LIKE '"%' THEN replace(f.name[2:-2], '""', '"') ELSE f.name END, '')
            AS network,
        try_cast(f.time AS DOUBLE) AS time_ms
    FROM fields)"""

WRITE_RUN_LOG = f"""WITH {MATCHED_RUNS}
SELECT variant,
    row_number() OVER (PARTITION BY variant ORDER BY finished, run_id, network) - 1 AS idx,
    network, (finished - started) / 1000 AS time_ms
FROM runs WHERE finished >= started"""

READ_RUN_LOGS = f"WITH {_LOG_LINES} SELECT * FROM lines WHERE idx IS NOT NULL"

UNION_RUN_LOGS = f"""WITH {_LOG_LINES}
SELECT idx, network, time_ms, variant FROM lines WHERE idx IS NOT NULL UNION ALL FROM run_log"""

TIMING_REPORT = f"""WITH {_LOG_LINES}
SELECT f.variant, count(DISTINCT f.file_path) AS n_files, count(idx) AS n_rows,
    count(l.file_path) - count(idx) AS n_bad, count(network) AS n_named,
    count(time_ms) AS n_timed, avg(time_ms) AS mean_ms
FROM files f LEFT JOIN lines l ON l.file_path = f.file_path GROUP BY f.variant"""

MEAN_TIME = f"""WITH {_TIMED}
SELECT variant, count(*) AS n_runs, avg(time_ms) AS mean_ms FROM timed GROUP BY variant"""

TIME_HISTOGRAM = f"""WITH {_TIMED},
pooled AS (
    SELECT min(time_ms) AS low, max(time_ms) - low AS spread, list(DISTINCT variant) AS variants,
        quantile_cont(time_ms, 0.75) - quantile_cont(time_ms, 0.25) AS iqr, count(*) AS n
    FROM timed HAVING n > 0),
binning AS (
    SELECT *, unnest(variants) AS variant, CASE WHEN spread = 0 THEN 1 ELSE
        ceil(spread / least(nullif(2 * iqr * n ** (-1 / 3), 0), spread / (log2(n) + 1)))::BIGINT
        END AS n_bins
    FROM pooled),
bins AS (
    SELECT variant, bin_no, n_bins, low + bin_no * spread / n_bins AS bin_low,
        low + (bin_no + 1) * spread / n_bins AS bin_high
    FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM binning))
SELECT b.variant, bin_no, bin_low, bin_high,
    count(*) FILTER (time_ms >= bin_low AND (time_ms < bin_high OR bin_no = n_bins - 1)) AS n_runs
FROM bins b JOIN timed t ON t.variant = b.variant GROUP BY ALL"""

TIME_DENSITY = f"""WITH {_TIMED},
grid AS (
    SELECT variant, stddev_samp(time_ms) * count(*) ** -0.2 AS bandwidth,
        (SELECT min(time_ms) FROM timed) AS low, (SELECT max(time_ms) FROM timed) AS high,
        unnest(range(200))::INT AS point_no
    FROM timed GROUP BY variant HAVING min(time_ms) < max(time_ms)),
points AS (SELECT *, low + point_no * (high - low) / 199 AS x FROM grid)
SELECT variant, point_no, x, bandwidth,
    avg(exp(-pow((x - time_ms) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM points JOIN timed USING (variant) GROUP BY variant, point_no, x, bandwidth"""

PROFILE_RUN_LOG = """
SELECT unnest(['idx', 'network', 'time_ms', 'variant']) AS column_name,
    unnest([0, 1, 2, 3]) AS column_no,
    unnest(['bigint', 'string', 'double', 'string']) AS data_type,
    count(*) AS n_rows,
    unnest([count(idx), count(network), count(*) FILTER (NOT isnan(time_ms)), count(variant)])
        AS n_filled
FROM run_log"""

RUN_TIME_SUMMARY = f"""WITH {_TIMED}
SELECT variant, count(*) AS n_runs, sum(time_ms) AS total_ms, avg(time_ms) AS mean_ms,
    quantile_cont(time_ms, 0.5) AS median_ms, quantile_cont(time_ms, 0.95) AS p95_ms,
    first(network ORDER BY time_ms, network) FILTER (network IS NOT NULL) AS fastest_network,
    first(network ORDER BY time_ms DESC, network) FILTER (network IS NOT NULL) AS slowest_network
FROM timed GROUP BY variant"""

VARIANT_SPEEDUP = f"""WITH {_TIMED}, {_VARIANT_TIMES}
SELECT *, CASE WHEN spark_ms > 0 AND py_ms > 0 THEN py_ms / spark_ms END AS speedup
FROM variant_times"""

COMPARE_VARIANTS = f"""WITH {DECODED_GRAPH}, {_EDGE_COUNTS}, {_TIMED}, {_VARIANT_TIMES}
SELECT network, row_number() OVER (ORDER BY n_edges DESC, network)::INT AS size_rank, n_edges,
    spark_ms, py_ms
FROM edge_counts LEFT JOIN variant_times USING (network) QUALIFY size_rank <= 10"""

TIME_AGAINST_SIZE = f"""WITH {DECODED_GRAPH}, {_EDGE_COUNTS}, {_TIMED}
SELECT variant, count(*) AS n_runs,
    CASE WHEN min(n_edges) < max(n_edges) THEN regr_slope(time_ms, n_edges) END AS ms_per_edge,
    CASE WHEN min(n_edges) < max(n_edges) THEN regr_intercept(time_ms, n_edges) END AS fixed_ms,
    CASE WHEN min(n_edges) < max(n_edges) AND min(time_ms) < max(time_ms)
        THEN corr(time_ms, n_edges) ** 2 END AS r_squared
FROM timed JOIN edge_counts USING (network) GROUP BY variant"""
