"""DuckDB reference SQL for the final incremental and streaming results, using the full tables."""

from kithlink.queries.inputs_sql import (
    DECODED_GRAPH,
    DESCRIBED_PAIRS,
    FEATURE_LIST,
    MATCHED_RUNS,
    VALID_CHANGES,
)

_MERGED = f"""{DECODED_GRAPH}, {VALID_CHANGES},
decisions AS (
    FROM changes QUALIFY row_number() OVER (
        PARTITION BY network, src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT network, src, dst, change_id AS last_change_id
    FROM edges FULL JOIN decisions USING (network, src, dst) WHERE op IS DISTINCT FROM 'remove')"""

MERGE_EDGE_CHANGES = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_LINK_DATASETS = f"""WITH {_MERGED},
people AS (
    SELECT network, count(*) AS n
    FROM (FROM node_ids UNION SELECT network, unnest([src, dst]) FROM merged) GROUP BY network),
compared AS (
    SELECT network, count(weight) AS before, count(is_after) AS after,
        count(is_after) FILTER (src <> dst) AS joined, count(*) AS either
    FROM edges FULL JOIN (SELECT *, true AS is_after FROM merged) USING (network, src, dst)
    GROUP BY network),
counts AS (
    SELECT network, coalesce(before, 0) AS edges_before, coalesce(after, 0) AS edges_after,
        coalesce(either > least(before, after), false) AS rebuilt,
        floor(edges_after * 0.01::DOUBLE)::BIGINT AS k,
        CASE WHEN n * (n - 1) - 2 * joined >= k THEN k ELSE 0 END AS n_true
    FROM people LEFT JOIN compared USING (network))
SELECT * EXCLUDE (k), n_true AS n_false FROM counts"""

STREAM_NODE_DEGREES = f"""WITH {_MERGED},
after AS (
    SELECT network, node_id, count(*) AS n
    FROM (SELECT network, unnest([src, dst]) AS node_id FROM merged WHERE src <> dst) GROUP BY ALL)
SELECT network, node_id, coalesce(degree, 0) AS degree_before, coalesce(n, 0) AS degree_now
FROM (SELECT DISTINCT network, unnest([src, dst]) AS node_id FROM changes)
LEFT JOIN degrees USING (network, node_id) LEFT JOIN after USING (network, node_id)"""

STREAM_LINK_FEATURES = f"""WITH {DECODED_GRAPH}, {VALID_CHANGES},
pairs AS (FROM changes WHERE op = 'add'), {DESCRIBED_PAIRS}
SELECT change_id, network, from_id, to_id, {FEATURE_LIST}, true AS label FROM features"""

STREAM_DAILY_CHANGES = f"""WITH {VALID_CHANGES}
SELECT network, make_timestamp(epoch_us(changed_at))::DATE AS change_day,
    count(*) FILTER (op = 'add') AS n_adds, count(*) FILTER (op = 'remove') AS n_removes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late,
    len(list_distinct(list(src) || list(dst))) AS n_people
FROM changes GROUP BY ALL"""

STREAM_RUN_TIMES = f"""WITH {MATCHED_RUNS}
SELECT variant, date_trunc('hour', make_timestamp(coalesce(started, finished))) AS hour_start,
    count(*) FILTER (finished >= started) AS n_done,
    count(*) FILTER (finished IS NULL) AS n_open,
    count(*) FILTER (finished < started OR started IS NULL) AS n_broken,
    avg((finished - started) / 1000) FILTER (finished >= started) AS mean_ms,
    max((finished - started) / 1000) FILTER (finished >= started) AS max_ms
FROM runs GROUP BY ALL"""
