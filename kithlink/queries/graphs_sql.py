"""DuckDB SQL equivalents of the queries that transform and profile the decoded networks."""

from kithlink.queries.inputs_sql import (
    ATTRIBUTE_LIST,
    DECODED_GRAPH,
    DESCRIBED_PAIRS,
    MEAN_YEARS,
    NEIGHBOR_LISTS,
    NETWORK_SIZES,
    NODE_VALUES,
    render_per_attribute,
)

_ALL_PAIRS = """
pairs AS (
    SELECT a.network, a.node_id AS src, b.node_id AS dst, l.src IS NOT NULL AS is_edge,
        least(a.year, b.year) AS low_year, greatest(a.year, b.year) AS high_year
    FROM nodes a JOIN nodes b ON a.network = b.network AND a.node_id < b.node_id
    LEFT JOIN links l ON l.network = a.network AND l.src = a.node_id AND l.dst = b.node_id)"""

_LINK_RATE = "count(*) AS n_pairs, count(*) FILTER (is_edge) AS n_edges, avg(is_edge::INT) AS link_rate"

_ARC_VALUES = f"""{NODE_VALUES},
arc_values AS (
    SELECT a.network, a.node_id, a.attribute, a.value AS own, b.value AS other
    FROM arcs e
    JOIN node_values a ON a.network = e.network AND a.node_id = src
    JOIN node_values b ON b.network = e.network AND b.node_id = dst AND b.attribute = a.attribute)
"""

VALIDATE_ATTRIBUTE_ROWS = """
SELECT DISTINCT network, node_id, len(attrs)::INT AS width,
    coalesce(len(list_filter(attrs, lambda x: x IS NULL)), 0)::INT AS n_null,
    CASE WHEN attrs IS NULL THEN 'no_list' WHEN width < 7 THEN 'too_short'
        WHEN width > 7 THEN 'too_long' WHEN n_null > 0 THEN 'null_value' END AS problem
FROM attribute_rows WHERE problem IS NOT NULL"""

EXPAND_ATTRIBUTES = f"""
SELECT DISTINCT network, node_id, {render_per_attribute("attrs[{i}] AS {name}")}
FROM attribute_rows WHERE len(attrs) = 7"""

ATTRIBUTE_PARTITION = render_per_attribute(
    """SELECT network, node_id, '{name}' AS attribute, attrs[{i}] AS attr_value
    FROM attribute_rows WHERE len(attrs) = 7""",
    " UNION ",
)

NODE_TABLE = f"""WITH {DECODED_GRAPH}
SELECT network, node_id::VARCHAR AS node_id, {ATTRIBUTE_LIST}
FROM raw_nodes SEMI JOIN edges USING (network)"""

EDGE_TABLE = f"""WITH {DECODED_GRAPH}
SELECT network, src::VARCHAR AS source, dst::VARCHAR AS target FROM edges"""

MATRIX_TO_EDGES = f"WITH {DECODED_GRAPH} SELECT * FROM edges"

GRAPH_SIZE = (
    f"WITH {DECODED_GRAPH}, {NETWORK_SIZES} SELECT network, n_nodes, n_edges FROM sizes"
)

MEAN_YEAR = f"WITH {DECODED_GRAPH}, {MEAN_YEARS} SELECT * FROM mean_years"

NETWORK_STATS = f"""WITH {DECODED_GRAPH}, {MEAN_YEARS}, {NETWORK_SIZES}
SELECT network, n_nodes, n_edges, n_loops, mean_year, sample_size, n_non_edges, can_sample
FROM sizes LEFT JOIN mean_years USING (network)"""

ADJACENCY_LISTS = f"""WITH {DECODED_GRAPH}, {NEIGHBOR_LISTS}
SELECT network, node_id, coalesce(ids, []) AS neighbors, len(neighbors) AS n_neighbors
FROM node_ids LEFT JOIN lists USING (network, node_id)"""

IMPUTE_YEAR = f"""WITH {DECODED_GRAPH}, {MEAN_YEARS}
SELECT network, node_id, coalesce(nullif(year, 0), mean_year, 0) AS filled_year,
    year = 0 AS was_imputed
FROM nodes LEFT JOIN mean_years USING (network)"""

AUDIT_MATRIX = f"""WITH {DECODED_GRAPH},
cells AS (SELECT DISTINCT network, row_idx, col_idx FROM matrix_entries),
one_sided AS (SELECT * FROM cells EXCEPT SELECT network, col_idx, row_idx FROM cells),
conflicts AS (
    SELECT network FROM matrix_entries
    GROUP BY network, least(row_idx, col_idx), greatest(row_idx, col_idx)
    HAVING count(DISTINCT CASE WHEN isfinite(weight) THEN weight ELSE 1.0 END) > 1),
without_row AS (SELECT * FROM node_ids EXCEPT SELECT network, node_id FROM attribute_rows),
counts AS (
    SELECT name AS network, n_rows,
        (SELECT count(*) FROM cells WHERE network = name) AS n_cells,
        (SELECT count(*) FROM cells WHERE network = name AND row_idx = col_idx) AS n_loops,
        (SELECT count(*) FROM one_sided WHERE network = name) AS n_one_sided,
        (SELECT count(*) FROM conflicts WHERE network = name) AS n_weight_conflicts,
        (SELECT count(*) FROM without_row WHERE network = name) AS n_without_row
    FROM (SELECT network AS name, count(*) AS n_rows FROM matrix_entries GROUP BY network))
SELECT *, n_one_sided + n_weight_conflicts = 0 AS is_symmetric FROM counts"""

ATTRIBUTE_COVERAGE = f"""WITH {DECODED_GRAPH}, {NODE_VALUES}
SELECT network, attribute, sum(n)::BIGINT AS n_nodes,
    coalesce(sum(n) FILTER (value <> 0), 0)::BIGINT AS n_known, n_known / n_nodes AS known_share,
    count(*) FILTER (value <> 0) AS n_values,
    first(value ORDER BY n DESC, value) FILTER (value <> 0) AS top_value,
    coalesce(max(n) FILTER (value <> 0), 0) AS top_count
FROM (SELECT network, attribute, value, count(*) AS n FROM node_values GROUP BY ALL)
GROUP BY network, attribute"""

DEGREE_DISTRIBUTION = f"""WITH {DECODED_GRAPH}
SELECT DISTINCT network, degree, count(*) OVER (PARTITION BY network, degree) AS n_nodes,
    cume_dist() OVER (PARTITION BY network ORDER BY degree DESC) AS share_at_least
FROM degrees"""

FEATURE_LINK_RATES = f"""WITH {DECODED_GRAPH}, {_ALL_PAIRS}, {DESCRIBED_PAIRS}
SELECT network, is_dorm, is_year, is_faculty, is_gender, {_LINK_RATE} FROM features GROUP BY ALL"""

YEAR_MIXING = f"""WITH {DECODED_GRAPH}, {_ALL_PAIRS}
SELECT network, low_year, high_year, {_LINK_RATE}
FROM pairs WHERE 0 NOT IN (low_year, high_year) GROUP BY ALL"""

ATTRIBUTE_HOMOPHILY = f"""WITH {DECODED_GRAPH}, {_ARC_VALUES},
shares AS (
    SELECT *, count(*) OVER (PARTITION BY network, attribute, own)
        / count(*) OVER (PARTITION BY network, attribute) AS share
    FROM arc_values WHERE own <> 0 AND other <> 0)
SELECT network, attribute, count(*) // 2 AS n_edges, count(*) FILTER (own = other) // 2 AS n_same,
    avg(share) AS expected_share,
    CASE WHEN min(own) < max(own)
        THEN (n_same / n_edges - expected_share) / (1 - expected_share) END AS assortativity
FROM shares GROUP BY network, attribute"""

HIGH_SCHOOL_TIES = f"""WITH {DECODED_GRAPH}, {_ARC_VALUES}
SELECT own AS high_school,
    row_number() OVER (PARTITION BY own ORDER BY count(*) DESC, other)::INT AS tie_rank,
    other AS other_school, count(*) AS n_edges, count(DISTINCT network) AS n_networks
FROM arc_values WHERE attribute = 'high_school' AND 0 NOT IN (own, other) AND own <> other
GROUP BY own, other QUALIFY tie_rank <= 5"""

NEIGHBOR_VOTE = f"""WITH {DECODED_GRAPH}, {_ARC_VALUES}
SELECT network, node_id, attribute, first(other ORDER BY n DESC, other) AS voted_value,
    max(n) AS n_votes, sum(n)::BIGINT AS n_voters
FROM (
    SELECT network, node_id, attribute, other, count(*) AS n FROM arc_values
    WHERE attribute IN ('major_index', 'dorm', 'year', 'high_school') AND own = 0 AND other <> 0
    GROUP BY ALL)
GROUP BY ALL"""
