"""Builds small MATLAB Level 5 files for the tests."""

import struct
import zlib

import numpy as np

HEADER = b"MATLAB 5.0 MAT-file".ljust(124) + b"\x00\x01IM"
DATA_TYPES = {"int8": 1, "uint8": 2, "uint16": 4, "int32": 5, "uint32": 6, "float64": 9}
ARRAY_CLASSES = {"char": 4, "sparse": 5, "float64": 6, "uint16": 11, "int32": 12}


def element(data_type, payload):
    if 0 < len(payload) <= 4:
        return struct.pack("<HH", data_type, len(payload)) + payload.ljust(4, b"\0")
    return (
        struct.pack("<II", data_type, len(payload)) + payload + bytes(-len(payload) % 8)
    )


def numbers(values, dtype):
    return element(DATA_TYPES[dtype], np.asarray(values, dtype).tobytes(order="F"))


def variable(name, array_class, shape, *data):
    header = numbers([ARRAY_CLASSES[array_class], 0], "uint32") + numbers(
        shape, "int32"
    )
    return element(14, header + element(1, name.encode()) + b"".join(data))


def encode_sparse(name, shape, entries):
    """Encode a sparse matrix in CSC format. ``entries`` maps (row, column) to a weight."""
    coords = sorted(entries, key=lambda coord: coord[::-1])
    column_offsets = np.searchsorted(
        [column for _, column in coords], range(shape[1] + 1)
    )
    return variable(
        name,
        "sparse",
        shape,
        numbers([row for row, _ in coords], "int32"),
        numbers(column_offsets, "int32"),
        numbers([entries[coord] for coord in coords], "float64"),
    )


def encode_dense(name, values, array_class="float64", stored_as=None, width=7):
    matrix = np.asarray(values).reshape(-1, width)
    return variable(
        name, array_class, matrix.shape, numbers(matrix, stored_as or array_class)
    )


def compress_element(data):
    compressed = zlib.compress(data)
    return struct.pack("<II", 15, len(compressed)) + compressed


def build_mat_file(*variables):
    return HEADER + b"".join(variables)


def build_network_file(n_nodes, entries, attributes):
    matrix = encode_sparse("A", (n_nodes, n_nodes), entries)
    return build_mat_file(
        compress_element(matrix), encode_dense("local_info", attributes)
    )
