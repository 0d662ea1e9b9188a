"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

from kithlink.schema import ATTRIBUTES, FEATURES

ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
FEATURE_LIST = ", ".join(FEATURES)


def render_per_attribute(template: str, separator: str = ", ") -> str:
    """Render and join the template for each attribute's ``name`` and one-based index ``i``."""
    return separator.join(
        template.format(name=name, i=i) for i, name in enumerate(ATTRIBUTES, 1)
    )


# `edges` includes self-loops; `links` and `arcs` exclude them.
# Unknown attributes are 0 in `nodes`; absent attributes stay null in `raw_nodes`.
DECODED_GRAPH = f"""
edges AS (
    SELECT network, least(row_idx, col_idx) AS src, greatest(row_idx, col_idx) AS dst,
        max(CASE WHEN isfinite(weight) THEN weight ELSE 1.0 END) AS weight
    FROM matrix_entries GROUP BY ALL),
links AS (SELECT network, src, dst FROM edges WHERE src <> dst),
arcs AS (SELECT * FROM links UNION ALL SELECT network, dst, src FROM links),
node_ids AS (
    SELECT network, node_id FROM attribute_rows
    UNION SELECT network, src FROM edges UNION SELECT network, dst FROM edges),
raw_nodes AS (
    SELECT network, node_id, {render_per_attribute("attrs[{i}] AS {name}")}
    FROM node_ids LEFT JOIN (SELECT DISTINCT * FROM attribute_rows WHERE len(attrs) = 7)
        USING (network, node_id)),
nodes AS (
    SELECT network, node_id, node_id + 1 AS vertex_id,
        {render_per_attribute("coalesce({name}, 0) AS {name}")}
    FROM raw_nodes),
degrees AS (
    SELECT n.network, node_id, count(dst) AS degree
    FROM node_ids n LEFT JOIN arcs a ON a.network = n.network AND a.src = node_id GROUP BY ALL)"""

NODE_VALUES = "node_values AS ({})".format(
    render_per_attribute(
        "SELECT network, node_id, '{name}' AS attribute, {name} AS value FROM nodes",
        " UNION ALL ",
    )
)

MEAN_YEARS = """
mean_years AS (
    SELECT network, sum(year)::DOUBLE / count(*) AS mean_year
    FROM nodes WHERE year <> 0 GROUP BY network)"""

# Requires the `nodes` and `pairs` CTEs.
DESCRIBED_PAIRS = f"""{MEAN_YEARS},
features AS (
    SELECT p.*,
        coalesce(a.vertex_id, src + 1) AS from_id, coalesce(b.vertex_id, dst + 1) AS to_id,
        coalesce(nullif(a.year, 0), mean_year, 0) AS src_year,
        coalesce(nullif(b.year, 0), mean_year, 0) AS dst_year,
        coalesce(a.dorm = b.dorm AND a.dorm <> 0, false)::INT AS is_dorm,
        (src_year = dst_year)::INT AS is_year,
        floor(abs(src_year - dst_year))::BIGINT AS year_diff,
        least(coalesce(a.high_school, 0), coalesce(b.high_school, 0)) AS from_high_school,
        greatest(coalesce(a.high_school, 0), coalesce(b.high_school, 0)) AS to_high_school,
        least(coalesce(a.major_index, 0), coalesce(b.major_index, 0)) AS from_major,
        greatest(coalesce(a.major_index, 0), coalesce(b.major_index, 0)) AS to_major,
        coalesce(a.student_fac = b.student_fac AND a.student_fac <> 0, false)::INT AS is_faculty,
        coalesce(a.gender = b.gender AND a.gender <> 0, false)::INT AS is_gender
    FROM pairs p
    LEFT JOIN nodes a ON a.network = p.network AND a.node_id = src
    LEFT JOIN nodes b ON b.network = p.network AND b.node_id = dst
    LEFT JOIN mean_years m ON m.network = p.network)"""

# Requires the `nodes` and `edges` CTEs.
NETWORK_SIZES = """
sizes AS (
    SELECT network, n_nodes, coalesce(m, 0) AS n_edges, coalesce(loops, 0) AS n_loops,
        floor(n_edges * 0.01::DOUBLE)::BIGINT AS sample_size,
        n_nodes * (n_nodes - 1) - 2 * (n_edges - n_loops) AS n_non_edges,
        n_non_edges >= sample_size AS can_sample
    FROM (SELECT network, count(*) AS n_nodes FROM nodes GROUP BY network)
    LEFT JOIN (
        SELECT network, count(*) AS m, count(*) FILTER (src = dst) AS loops
        FROM edges GROUP BY network) USING (network))"""

# Requires DECODED_GRAPH and the `pairs` CTE.
PAIR_TOPOLOGY = """
sides AS (
    SELECT p.network, p.src, p.dst, a.dst AS neighbor,
        bool_or(a.src = p.src) AS of_src, bool_or(a.src = p.dst) AS of_dst
    FROM (SELECT DISTINCT network, src, dst, unnest([src, dst]) AS end_id FROM pairs) p
    LEFT JOIN arcs a ON a.network = p.network AND a.src = end_id AND a.dst NOT IN (p.src, p.dst)
    GROUP BY ALL),
topology AS (
    SELECT s.network, src, dst,
        count(*) FILTER (of_src) AS src_degree, count(*) FILTER (of_dst) AS dst_degree,
        count(*) FILTER (of_src AND of_dst) AS common_neighbors,
        count(*) FILTER (of_src AND of_dst) / greatest(count(neighbor), 1) AS jaccard,
        coalesce(sum(1 / ln(degree)) FILTER (of_src AND of_dst), 0) AS adamic_adar,
        coalesce(sum(1 / degree) FILTER (of_src AND of_dst), 0) AS resource_allocation,
        count(*) FILTER (of_src) * count(*) FILTER (of_dst) AS preferential_attachment
    FROM sides s LEFT JOIN degrees d ON d.network = s.network AND d.node_id = neighbor
    GROUP BY s.network, src, dst)"""

VALID_CHANGES = """
changes AS (
    SELECT DISTINCT change_id, network, least(c.src, c.dst) AS src, greatest(c.src, c.dst) AS dst,
        op, changed_at, received_at
    FROM edge_changes c WHERE op IN ('add', 'remove') AND c.src <> c.dst)"""

MATCHED_RUNS = """
runs AS (
    SELECT run_id, network, variant,
        min(epoch_us(event_at)) FILTER (phase = 'start') AS started,
        max(epoch_us(event_at)) FILTER (phase = 'finish') AS finished
    FROM run_events WHERE phase IN ('start', 'finish') GROUP BY ALL)"""

PAJEK_RECORDS = r"""
pajek_fields AS (
    SELECT DISTINCT network, line_no, list_transform(
        regexp_extract_all(line_text, '"[^"]*"?|[^ \t\r"]+'), lambda x: replace(x, '"', '')) AS f
    FROM pajek_lines),
pajek_sections AS (
    SELECT *,
        last_value(CASE WHEN f[1] LIKE '*%' THEN lower(f[1]) END IGNORE NULLS)
            OVER (PARTITION BY network ORDER BY line_no) AS section,
        CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN f[1]::BIGINT END AS a,
        CASE WHEN regexp_full_match(f[2], '[0-9]{1,18}') THEN f[2]::BIGINT END AS b
    FROM pajek_fields WHERE len(f) > 0 AND NOT starts_with(f[1], '%')),
records AS (
    SELECT *, CASE
        WHEN f[1] LIKE '*%' THEN 'header'
        WHEN section = '*vertices' AND a IS NOT NULL AND len(f) > 1 THEN 'vertex'
        WHEN section = '*edges' AND a + b IS NOT NULL THEN 'edge'
        WHEN section = '*arcs' AND a + b IS NOT NULL THEN 'arc'
        ELSE 'bad' END AS kind
    FROM pajek_sections)"""

NODELIST_RECORDS = rf"""
nodelist_text AS (
    SELECT network, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM (SELECT DISTINCT * FROM nodelist_lines)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY network)),
nodelist_body AS (
    SELECT *, string_split(text, chr(9)) AS f,
        coalesce(regexp_full_match(text, '-?[0-9]{{1,9}}(\t-?[0-9]{{1,9}}){{7,}}'), false) AS good
    FROM nodelist_text
    QUALIFY count(*) FILTER (text = '') OVER (PARTITION BY network ORDER BY line_no) = 0),
listed AS (
    SELECT network, try_cast(f[1] AS BIGINT) AS node_id, line_no,
        {render_per_attribute("try_cast(f[{i} + 1] AS INT) AS {name}")}
    FROM nodelist_body WHERE good
    QUALIFY line_no = max(line_no) OVER (PARTITION BY network, node_id))"""

TEXT_GRAPH = f"""{PAJEK_RECORDS}, {NODELIST_RECORDS},
vertices AS (
    SELECT network, a AS vertex_id, arg_min(f[2], line_no) AS vertex_label,
        row_number() OVER (PARTITION BY network ORDER BY min(line_no)) - 1 AS node_id
    FROM records WHERE kind = 'vertex' GROUP BY network, a),
edge_lines AS (
    SELECT r.network, x.node_id AS x, y.node_id AS y
    FROM records r
    LEFT JOIN vertices x ON x.network = r.network AND x.vertex_id = a
    LEFT JOIN vertices y ON y.network = r.network AND y.vertex_id = b
    WHERE kind IN ('edge', 'arc')),
edges AS (
    SELECT DISTINCT network, least(x, y) AS src, greatest(x, y) AS dst
    FROM edge_lines WHERE x + y IS NOT NULL),
nodes AS (
    SELECT network, node_id, vertex_id, {render_per_attribute("coalesce({name}, 0) AS {name}")}
    FROM vertices LEFT JOIN listed USING (network, node_id))"""

# Requires the `edges` CTE.
NEIGHBOR_LISTS = """
lists AS (
    SELECT network, src AS node_id, list(dst ORDER BY dst) AS ids
    FROM (SELECT network, src, dst FROM edges UNION SELECT network, dst, src FROM edges)
    GROUP BY ALL)"""
