"""Brute-force DuckDB reference SQL for the neighbourhood and suggestion queries."""

from kithlink.queries.inputs_sql import (
    DECODED_GRAPH,
    DESCRIBED_PAIRS,
    PAIR_TOPOLOGY,
    VALID_CHANGES,
)

_TWO_STEPS = """
two_steps AS (
    SELECT a.network, a.src, b.dst, count(*) AS n
    FROM arcs a JOIN arcs b ON a.network = b.network AND a.dst = b.src GROUP BY ALL)"""

_SUGGESTIONS = f"""{_TWO_STEPS},
suggestions AS (
    SELECT network, src AS node_id,
        row_number() OVER (PARTITION BY network, src ORDER BY n DESC, dst)::INT AS suggestion_rank,
        dst AS candidate_id, n AS common_neighbors
    FROM two_steps ANTI JOIN arcs USING (network, src, dst)
    WHERE src <> dst QUALIFY suggestion_rank <= 10)"""

_WALKS = f"""{_TWO_STEPS},
walks AS (
    SELECT p.*,
        (SELECT count(*) FROM arcs a
            WHERE a.network = p.network AND a.src = p.src AND a.dst = p.dst) AS walks_1,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM two_steps t
            WHERE t.network = p.network AND t.src = p.src AND t.dst = p.dst) AS walks_2,
        coalesce(three.n, 0)::BIGINT AS walks_3
    FROM candidate_pairs p LEFT JOIN (
        SELECT pair_id, sum(n) AS n FROM candidate_pairs c
        JOIN arcs a ON a.network = c.network AND a.src = c.src
        JOIN two_steps t ON t.network = c.network AND t.src = a.dst AND t.dst = c.dst
        GROUP BY pair_id) three USING (pair_id))"""

TOPOLOGY_FEATURES = f"""WITH {DECODED_GRAPH},
pairs AS (FROM candidate_pairs WHERE src <> dst), {PAIR_TOPOLOGY}
SELECT pair_id, t.* EXCLUDE (network, src, dst)
FROM pairs JOIN topology t USING (network, src, dst)"""

KATZ_SCORES = f"""WITH {DECODED_GRAPH}, {_WALKS}
SELECT pair_id, walks_1, walks_2, walks_3,
    (0.05 * walks_1 + 0.0025 * walks_2 + 0.000125 * walks_3)::DOUBLE AS katz
FROM walks WHERE src <> dst"""

PAIR_DISTANCE = f"""WITH {DECODED_GRAPH}, {_WALKS},
halfway AS MATERIALIZED (
    SELECT pair_id, w.network, t.dst AS src, w.dst
    FROM walks w JOIN two_steps t ON t.network = w.network AND t.src = w.src
    WHERE walks_1 + walks_2 + walks_3 = 0),
four AS (SELECT DISTINCT pair_id FROM halfway SEMI JOIN two_steps USING (network, src, dst))
SELECT pair_id, CASE WHEN src = dst THEN 0 WHEN walks_1 > 0 THEN 1 WHEN walks_2 > 0 THEN 2
    WHEN walks_3 > 0 THEN 3 WHEN pair_id IN (FROM four) THEN 4 END AS hops
FROM walks"""

SCORE_AUC = f"""WITH {DECODED_GRAPH},
pairs AS (FROM candidate_pairs WHERE src <> dst AND label IS NOT NULL),
{DESCRIBED_PAIRS}, {PAIR_TOPOLOGY},
scores AS (
    SELECT label,
        unnest(['is_dorm', 'is_faculty', 'is_gender', 'is_year', 'common_neighbors', 'jaccard',
            'preferential_attachment']) AS score_name,
        unnest([is_dorm, is_faculty, is_gender, is_year, common_neighbors, jaccard,
            preferential_attachment]) AS score
    FROM features JOIN topology USING (network, src, dst)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
        + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM scores)
SELECT score_name, count(*) FILTER (label) AS n_true, count(*) FILTER (NOT label) AS n_false,
    avg(score) FILTER (label) AS mean_true, avg(score) FILTER (NOT label) AS mean_false,
    (sum(mid_rank) FILTER (label) - n_true * (n_true + 1) / 2) / nullif(n_true * n_false, 0) AS auc
FROM ranked GROUP BY score_name"""

NODE_CLUSTERING = f"""WITH {DECODED_GRAPH}, {_TWO_STEPS},
closed AS (
    SELECT network, src AS node_id, sum(n) // 2 AS n
    FROM two_steps SEMI JOIN arcs USING (network, src, dst) GROUP BY ALL)
SELECT network, node_id, degree, coalesce(n, 0)::BIGINT AS triangles,
    CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END AS clustering
FROM degrees LEFT JOIN closed USING (network, node_id)"""

SIMILAR_NEIGHBORHOODS = f"""WITH {DECODED_GRAPH}, {_TWO_STEPS}
SELECT t.network, t.src, t.dst, n / (a.degree + b.degree - n) AS jaccard,
    l.src IS NOT NULL AS is_edge
FROM two_steps t
JOIN degrees a ON a.network = t.network AND a.node_id = t.src
JOIN degrees b ON b.network = t.network AND b.node_id = t.dst
LEFT JOIN links l ON l.network = t.network AND l.src = t.src AND l.dst = t.dst
WHERE t.src < t.dst AND least(a.degree, b.degree) >= 3 AND jaccard >= 0.5"""

FRIEND_SUGGESTIONS = f"WITH {DECODED_GRAPH}, {_SUGGESTIONS} SELECT * FROM suggestions"

COLD_START_SUGGESTIONS = f"""WITH {DECODED_GRAPH},
people AS (FROM nodes JOIN degrees USING (network, node_id)),
matches AS (
    SELECT a.network, a.node_id, b.node_id AS candidate_id, b.degree AS candidate_degree,
        (a.dorm = b.dorm AND a.dorm <> 0)::INT + (a.year = b.year AND a.year <> 0)::INT
        + (a.major_index = b.major_index AND a.major_index <> 0)::INT
        + (a.high_school = b.high_school AND a.high_school <> 0)::INT AS n_matches
    FROM people a JOIN people b ON a.network = b.network AND a.node_id <> b.node_id
    WHERE a.degree = 0)
SELECT network, node_id, row_number() OVER (
        PARTITION BY network, node_id ORDER BY n_matches DESC, candidate_degree DESC, candidate_id
    )::INT AS suggestion_rank, candidate_id, n_matches, candidate_degree
FROM matches WHERE n_matches > 0 QUALIFY suggestion_rank <= 10"""

BACKTEST_SUGGESTIONS = f"""WITH {DECODED_GRAPH}, {VALID_CHANGES}, {_SUGGESTIONS},
new_links AS (SELECT network, src, dst FROM changes WHERE op = 'add' EXCEPT FROM links),
foreseen AS (
    SELECT DISTINCT network, least(node_id, candidate_id) AS src,
        greatest(node_id, candidate_id) AS dst, true AS hit
    FROM suggestions)
SELECT network, count(*) AS n_new, count(n) AS n_closing, count(hit) AS n_hits,
    n_hits / n_new AS recall
FROM new_links
LEFT JOIN two_steps USING (network, src, dst) LEFT JOIN foreseen USING (network, src, dst)
GROUP BY network"""

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {DECODED_GRAPH},
reached(network, node_id, origin) AS (
    SELECT network, node_id, node_id FROM node_ids n
    WHERE NOT EXISTS (FROM links l WHERE l.network = n.network AND l.dst = n.node_id)
    UNION
    SELECT r.network, a.dst, origin
    FROM reached r JOIN arcs a ON a.network = r.network AND a.src = r.node_id AND a.dst > origin),
sized AS (
    SELECT network, node_id, min(origin) AS component_id,
        count(*) OVER (PARTITION BY network, min(origin)) AS component_size
    FROM reached GROUP BY network, node_id)
SELECT *, rank() OVER (PARTITION BY network ORDER BY component_size DESC, component_id) = 1
    AS in_largest
FROM sized"""

ROOTED_PAGERANK = f"""WITH RECURSIVE {DECODED_GRAPH},
roots AS (
    SELECT network, first(node_id ORDER BY degree DESC, node_id) AS root_id
    FROM degrees WHERE degree > 0 GROUP BY network),
moves AS MATERIALIZED (
    SELECT a.network, src, dst, 0.85::DOUBLE / degree AS chance
    FROM arcs a JOIN degrees d ON d.network = a.network AND d.node_id = src
    UNION ALL SELECT network, node_id, root_id, 0.15 FROM degrees JOIN roots USING (network)),
walker(network, node_id, step, score) AS (
    SELECT network, root_id, 0, 1::DOUBLE FROM roots
    UNION ALL
    SELECT w.network, dst, step + 1, sum(score * chance)
    FROM walker w JOIN moves m ON m.network = w.network AND m.src = w.node_id
    WHERE step < 20 GROUP BY ALL)
SELECT w.network, node_id, root_id, score, node_id <> root_id AND a.src IS NULL AS is_candidate
FROM walker w JOIN roots r ON r.network = w.network
LEFT JOIN arcs a ON a.network = w.network AND a.src = root_id AND a.dst = node_id
WHERE step = 20"""
