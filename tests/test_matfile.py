"""Tests for the MAT file decoder. The corrupt files are synthetic."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithlink.schema import ATTRIBUTES
from kithlink.sources.matfile import (
    CHUNK_ROWS,
    Chunk,
    InvalidMatFileError,
    decode_network,
)
from tests.mat_builder import (
    HEADER,
    compress_element,
    encode_dense,
    build_mat_file,
    numbers,
    encode_sparse,
    variable,
)

CELLS = {(2, 0): 0.5, (0, 2): 2.0, (1, 1): 0.0}
ROWS = [[1, 2, 3, 4, 5, 2006, 60000], [0] * 7]
MATRIX = encode_sparse("A", (3, 3), CELLS)
INFO = encode_dense("local_info", ROWS)
NOTE = variable("note", "char", (1, 2), numbers([104, 105], "uint16"))


def split_into_blocks(content, size):
    return (content[start : start + size] for start in range(0, len(content), size))


def decode_file(content, block_size=1 << 20):
    """Decode a file and reassemble its chunks into matrix cells and attribute rows."""
    *chunks, summary = decode_network(
        split_into_blocks(content, block_size), ATTRIBUTES
    )
    fields = defaultdict(list)
    for chunk in chunks:
        if chunk.variable in (summary.cell_variable, summary.node_variable):
            assert len(fields[chunk.field]) == chunk.number * CHUNK_ROWS
            fields[chunk.field] += chunk.values.tolist()
    assert fields["node_id"] == list(range(summary.n_nodes))
    assert len(fields["col_idx"]) == len(fields["weight"]) == summary.n_cells
    cells = dict(zip(zip(fields["row_idx"], fields["col_idx"]), fields["weight"]))
    return cells, [list(row) for row in zip(*(fields[name] for name in ATTRIBUTES))]


def status(content):
    try:
        decode_file(content or b"")
    except InvalidMatFileError as error:
        return error.status
    return "ok"


@pytest.mark.parametrize(
    "variables",
    [
        (MATRIX, INFO),
        (compress_element(INFO), NOTE, compress_element(MATRIX)),
        (
            MATRIX,
            encode_dense("local_info", ROWS, stored_as="uint16"),
            compress_element(NOTE),
        ),
        (
            encode_dense("other", [1], width=1),
            MATRIX,
            encode_dense("local_info", ROWS, "int32"),
        ),
    ],
    ids=["plain", "compressed", "narrow storage", "integers"],
)
def test_decoding_is_independent_of_order_compression_and_storage_type(variables):
    for block_size in (1, 7, 1000):
        assert decode_file(build_mat_file(*variables), block_size) == (CELLS, ROWS)


def test_decodes_hand_encoded_file():
    matrix = bytes.fromhex(
        "0e000000 58000000"
        "06000000 08000000 05000000 01000000"
        "05000000 08000000 02000000 02000000"
        "01000100 41000000"
        "05000400 01000000"
        "05000000 0c000000 00000000 01000000 01000000 00000000"
        "09000000 08000000 000000000000f03f"
    )
    assert decode_file(HEADER + matrix + INFO)[0] == {(1, 0): 1.0}


def test_uses_last_duplicate_variable_and_ignores_unused_capacity():
    row_indices = numbers([1, 99], "int32")
    col_pointers = numbers([0, 0, 1, 1], "int32")
    overallocated = variable(
        "A", "sparse", (3, 3), row_indices, col_pointers, numbers([4.0, 5.0], "float64")
    )
    assert decode_file(build_mat_file(MATRIX, INFO, overallocated)) == (
        {(1, 1): 4.0},
        ROWS,
    )


def test_chunks_stay_aligned_across_long_empty_and_dense_columns():
    n, rng = 3 * CHUNK_ROWS, np.random.default_rng(1)
    cells = {(row, 5): 1.0 for row in range(0, n, 2)}
    cells |= {
        (a, b): float(a) for a, b in rng.integers(n // 2, n, (30_000, 2)).tolist()
    }
    rows = rng.integers(0, 9, (CHUNK_ROWS + 3, 7)).tolist()
    content = build_mat_file(
        compress_element(encode_sparse("A", (n, n), cells)),
        compress_element(encode_dense("local_info", rows)),
    )
    assert decode_file(content, block_size=4099) == (cells, rows)


def test_peak_decoding_memory_is_far_below_uncompressed_size():
    n = 3000
    row_indices = np.tile(np.arange(n), n)
    col_pointers = np.arange(n + 1) * n
    elements = (
        numbers(row_indices, "int32"),
        numbers(col_pointers, "int32"),
        numbers(np.ones(n * n), "float64"),
    )
    uncompressed = variable("A", "sparse", (n, n), *elements)
    blocks = split_into_blocks(
        build_mat_file(compress_element(uncompressed), INFO), 1 << 16
    )
    totals = defaultdict(float)
    tracemalloc.start()
    try:
        for part in decode_network(blocks, ATTRIBUTES):
            if isinstance(part, Chunk):
                totals[part.field] += part.values.sum()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert totals["row_idx"] == totals["col_idx"] == row_indices.sum()
    assert totals["weight"] == part.n_cells == n * n
    assert peak_bytes < len(uncompressed) / 20


INVALID_FILE_CASES = {
    "null": (None, "unreadable"),
    "empty": (b"", "unreadable"),
    "foreign": (b"PK\x03\x04" * 64, "unreadable"),
    "cut tag": (build_mat_file(MATRIX, INFO, b"\x0e\0"), "unreadable"),
    "cut other variable": (build_mat_file(MATRIX, INFO, NOTE[:-9]), "unreadable"),
    "bad checksum": (
        build_mat_file(INFO, compress_element(MATRIX)[:-2] + b"??"),
        "unreadable",
    ),
    "cell outside": (
        build_mat_file(encode_sparse("A", (3, 3), {(3, 0): 1.0}), INFO),
        "unreadable",
    ),
    "header only": (HEADER, "missing_variable"),
    "no attributes": (build_mat_file(MATRIX), "missing_variable"),
    "dense A": (build_mat_file(encode_dense("A", np.eye(7)), INFO), "missing_variable"),
    "sparse attributes": (
        build_mat_file(MATRIX, encode_sparse("local_info", (3, 7), {})),
        "missing_variable",
    ),
    "not square": (
        build_mat_file(encode_sparse("A", (3, 4), CELLS), INFO),
        "bad_shape",
    ),
    "six wide": (
        build_mat_file(MATRIX, encode_dense("local_info", range(6), width=6)),
        "bad_shape",
    ),
    "too many rows": (
        build_mat_file(MATRIX, encode_dense("local_info", ROWS * 2)),
        "bad_shape",
    ),
}


@pytest.mark.parametrize("fault", INVALID_FILE_CASES)
def test_invalid_files_report_expected_status(fault):
    content, expected = INVALID_FILE_CASES[fault]
    assert status(content) == expected


def test_rejects_truncated_files():
    content = build_mat_file(compress_element(MATRIX), INFO)
    assert "ok" not in {status(content[:length]) for length in range(len(content))}


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, len(MATRIX + INFO) - 1), st.integers(0, 255), max_size=4
    )
)
def test_random_corruption_yields_status_without_unexpected_errors(corrupt_bytes):
    body = bytes(corrupt_bytes.get(i, byte) for i, byte in enumerate(MATRIX + INFO))
    assert status(HEADER + body) in {
        "ok",
        "unreadable",
        "missing_variable",
        "bad_shape",
    }
