"""DuckDB SQL equivalents of the pair and non-edge queries with default parameters."""

from kithlink.queries.inputs_sql import (
    DECODED_GRAPH,
    DESCRIBED_PAIRS,
    FEATURE_LIST,
    MEAN_YEARS,
    NETWORK_SIZES,
)


def _sampling_hash(key: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', 21, {key})), 1, 15))::BIGINT"


_DRAW = f"""
    {_sampling_hash("'x', network, draw")} % n_nodes AS x,
    {_sampling_hash("'y', network, draw")} % (n_nodes - 1) AS y"""

_SAMPLES = f"""{NETWORK_SIZES},
positions AS (
    SELECT network, node_id, row_number() OVER (PARTITION BY network ORDER BY node_id) - 1 AS i
    FROM nodes),
draws AS (
    SELECT network, sample_size, draw, {_DRAW}
    FROM (
        SELECT *, unnest(range(
            (4 * sample_size + 64) * n_nodes * n_nodes // (n_non_edges - sample_size + 1))) AS draw
        FROM sizes WHERE can_sample AND sample_size > 0)),
drawn AS (
    SELECT d.network, a.node_id AS src, b.node_id AS dst, sample_size, min(draw) AS first_draw
    FROM draws d
    JOIN positions a ON a.network = d.network AND a.i = x
    JOIN positions b ON b.network = d.network AND b.i = y + (y >= x)::INT
    GROUP BY ALL),
negatives AS (
    SELECT d.network, d.src, d.dst, false AS label, sample_size
    FROM drawn d ANTI JOIN edges e
        ON e.network = d.network AND e.src = least(d.src, d.dst) AND e.dst = greatest(d.src, d.dst)
    QUALIFY row_number() OVER (PARTITION BY d.network ORDER BY first_draw) <= sample_size)"""

PAIR_FEATURES = f"""WITH {DECODED_GRAPH}, pairs AS (FROM candidate_pairs), {DESCRIBED_PAIRS}
SELECT pair_id, network, from_id, to_id, {FEATURE_LIST}, label FROM features"""

_END_ATTRIBUTES = ", ".join(
    f"{endpoint}.{name} AS {endpoint}_{name}"
    for endpoint in ("src", "dst")
    for name in ("student_fac", "gender", "major_index", "dorm", "year", "high_school")
)

ENRICH_PAIRS = f"""WITH {DECODED_GRAPH}, {MEAN_YEARS}
SELECT p.*, mean_year, {_END_ATTRIBUTES}
FROM candidate_pairs p
LEFT JOIN mean_years m ON m.network = p.network
LEFT JOIN raw_nodes src ON src.network = p.network AND src.node_id = p.src
LEFT JOIN raw_nodes dst ON dst.network = p.network AND dst.node_id = p.dst"""

DISTINCT_CANDIDATES = """
SELECT network, src, dst, min(pair_id) AS pair_id, count(*) AS n_draws
FROM candidate_pairs GROUP BY ALL"""

DRAW_CANDIDATES = f"""WITH {DECODED_GRAPH}, {NETWORK_SIZES}
SELECT network, draw, x AS src, y + (y >= x)::INT AS dst
FROM (SELECT network, draw, {_DRAW} FROM (SELECT *, unnest(range(sample_size)) AS draw FROM sizes))
"""

REJECT_EDGES = f"""WITH {DECODED_GRAPH}
SELECT network, src, dst, min(pair_id) AS first_pair_id, count(*) AS n_draws,
    row_number() OVER (PARTITION BY network ORDER BY min(pair_id)) AS draw_rank
FROM candidate_pairs p
SEMI JOIN node_ids a ON a.network = p.network AND a.node_id = p.src
SEMI JOIN node_ids b ON b.network = p.network AND b.node_id = p.dst
ANTI JOIN arcs USING (network, src, dst)
WHERE src <> dst GROUP BY network, src, dst"""

SAMPLE_NEGATIVE = f"WITH {DECODED_GRAPH}, {_SAMPLES} SELECT * FROM negatives"
