"""Column names and table schemas shared by the whole library."""

# Node attributes, in the column order used by every file format. 0 means unknown.
ATTRIBUTES = (
    "student_fac",
    "gender",
    "major_index",
    "second_major",
    "dorm",
    "year",
    "high_school",
)

# Attribute features of a node pair and their data types, in training set column order.
FEATURES = {
    "is_dorm": "int",
    "is_year": "int",
    "year_diff": "bigint",
    "from_high_school": "int",
    "to_high_school": "int",
    "from_major": "int",
    "to_major": "int",
    "is_faculty": "int",
    "is_gender": "int",
}

# Node IDs are unique only within a network, so every key includes the network.
NODE_KEY = ["network", "node_id"]
PAIR_KEY = ["network", "src", "dst"]

ATTRIBUTE_FIELDS = ", ".join(f"{name} int" for name in ATTRIBUTES)
FEATURE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in FEATURES.items())

NODES = f"network string, node_id bigint, {ATTRIBUTE_FIELDS}"
EDGES = "network string, src bigint, dst bigint"
LINES = "network string, line_no bigint, line_text string"
LINKS = f"network string, from_id bigint, to_id bigint, {FEATURE_FIELDS}, label boolean"

INPUT_TABLES = {
    "matrix_entries": "network string, row_idx bigint, col_idx bigint, weight double",
    "attribute_rows": "network string, node_id bigint, attrs array<int>",
    "candidate_pairs": "pair_id bigint, network string, src bigint, dst bigint, label boolean",
    "edge_changes": (
        "change_id bigint, network string, src bigint, dst bigint, op string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "mat_files": "file_path string, modified_at timestamp, content binary",
    "pajek_lines": LINES,
    "nodelist_lines": LINES,
    "timing_files": "file_path string, content string",
    "run_log": "idx bigint, network string, time_ms double, variant string",
    "run_events": (
        "run_id bigint, network string, variant string, phase string, "
        "event_at timestamp, received_at timestamp"
    ),
}
