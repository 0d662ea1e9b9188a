"""DuckDB SQL equivalents of the Pajek and nodelist queries."""

from kithlink.queries.inputs_sql import (
    ATTRIBUTE_LIST,
    DECODED_GRAPH,
    NEIGHBOR_LISTS,
    NODELIST_RECORDS,
    PAJEK_RECORDS,
    TEXT_GRAPH,
)

READ_PAJEK = rf"""WITH {PAJEK_RECORDS}
SELECT network, line_no, kind,
    CASE WHEN kind <> 'bad' THEN a END AS first_no,
    CASE WHEN kind IN ('edge', 'arc') THEN b END AS second_no,
    CASE WHEN kind = 'vertex' THEN f[2] END AS vertex_label,
    CASE WHEN kind NOT IN ('edge', 'arc') THEN NULL
        WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN f[3]::DOUBLE ELSE 1.0 END AS weight
FROM records WHERE kind <> 'header'"""

READ_NODELIST = f"WITH {NODELIST_RECORDS} SELECT * FROM listed"

RELABEL_NODES = f"WITH {TEXT_GRAPH} SELECT * FROM vertices"

SIMPLIFY_EDGES = f"WITH {TEXT_GRAPH} SELECT * FROM edges"

LOAD_GRAPH = f"""WITH {TEXT_GRAPH}, {NEIGHBOR_LISTS}
SELECT network, node_id, vertex_id, vertex_label, {ATTRIBUTE_LIST}, coalesce(ids, []) AS neighbors
FROM vertices LEFT JOIN listed USING (network, node_id) LEFT JOIN lists USING (network, node_id)"""

VALIDATE_GRAPH_FILES = f"""WITH {TEXT_GRAPH},
unknown AS (SELECT network FROM listed ANTI JOIN vertices USING (network, node_id)),
unlisted AS (SELECT network FROM vertices ANTI JOIN listed USING (network, node_id)),
counts AS (
    SELECT name AS network,
        (SELECT b FROM records WHERE network = name AND kind = 'header' AND section = '*vertices'
            ORDER BY line_no LIMIT 1) AS declared_vertices,
        (SELECT count(*) FROM vertices WHERE network = name) AS n_vertices,
        (SELECT count(*) FROM records WHERE network = name AND kind = 'bad') AS bad_net_lines,
        (SELECT count(*) FROM edge_lines WHERE network = name AND x + y IS NULL) AS dangling_lines,
        (SELECT count(*) FROM nodelist_body WHERE network = name AND NOT good)
            AS bad_nodelist_lines,
        (SELECT count(*) FROM unknown WHERE network = name) AS unknown_ids,
        (SELECT count(*) FROM unlisted WHERE network = name) AS nodes_without_line
    FROM (SELECT network AS name FROM pajek_lines UNION SELECT network FROM nodelist_lines))
SELECT *, declared_vertices IS NOT DISTINCT FROM n_vertices
    AND bad_net_lines + dangling_lines + bad_nodelist_lines + unknown_ids + nodes_without_line = 0
    AS is_clean
FROM counts"""

EXPORT_GRAPH_FILES = f"""WITH {DECODED_GRAPH},
numbered AS (SELECT *, row_number() OVER (PARTITION BY network ORDER BY node_id) AS i FROM nodes),
networks AS (SELECT network, count(*) AS n FROM nodes GROUP BY network),
lines(network, file_kind, place, line_text) AS (
    SELECT network, 'net', [0], '*vertices ' || n FROM networks
    UNION ALL SELECT network, 'net', [1, i], concat_ws(' ', i, node_id, '0.0 0.0 ellipse')
    FROM numbered
    UNION ALL SELECT network, 'net', [2], '*edges' FROM networks
    UNION ALL SELECT e.network, 'net', [3, a.i, b.i], concat_ws(' ', a.i, b.i, weight)
    FROM edges e
    JOIN numbered a ON a.network = e.network AND a.node_id = src
    JOIN numbered b ON b.network = e.network AND b.node_id = dst
    UNION ALL SELECT network, 'nodelist', [0], replace('node_id, {ATTRIBUTE_LIST}', ', ', chr(9))
    FROM networks
    UNION ALL SELECT network, 'nodelist', [i], concat_ws(chr(9), i - 1, {ATTRIBUTE_LIST})
    FROM numbered)
SELECT network, file_kind,
    row_number() OVER (PARTITION BY network, file_kind ORDER BY place) AS line_no, line_text
FROM lines"""
