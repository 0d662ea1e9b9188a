import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlink.functions.hashing import sampling_hash
from kithlink.functions.numbers import floor_div, n_pairs, utc_date, utc_hour
from kithlink.functions.text import (
    network_name,
    parse_decimal,
    parse_number,
    plain_decimal,
)


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return evaluate


def test_network_name_is_file_name_before_first_dot(apply):
    paths = [
        "./data/North Hill7.mat",
        "a.b/c.d.mat",
        "x/._hidden.mat",
        "A+M 100%25.mat",
    ]
    assert apply(network_name, "string", paths) == [
        "North Hill7",
        "c",
        "",
        "A+M 100%25",
    ]


def test_plain_decimal_uses_shortest_positional_notation(apply):
    values = [
        1.0,
        0.5,
        0.0,
        -2.0,
        1e7,
        1e-5,
        -1.25e-7,
        2e23,
        1e22,
        0.1 + 0.2,
        1 / 3,
        123456789.125,
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply(plain_decimal, "double", values) == expected


def test_plain_decimal_round_trips_finite_doubles(apply):
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values = [value for value in values if np.isfinite(value)]
    formatted = apply(plain_decimal, "double", values)
    assert [float(text) for text in formatted] == values
    assert all("." in text and "e" not in text.lower() for text in formatted)


def test_parse_number_accepts_only_ascii_digits(apply):
    texts = ["007", "9" * 18, "9" * 19, "-1", " 1", "1\n", "٣", "", None]
    assert apply(parse_number, "string", texts) == [7, 10**18 - 1] + [None] * 7


def test_parse_decimal_accepts_sign_and_exponent(apply):
    texts = ["+1.", "-.5", "2E-2", "1d", "NaN", "Infinity", ".", "0x1p3"]
    assert apply(parse_decimal, "string", texts) == [1.0, -0.5, 0.02] + [None] * 5


def test_integer_arithmetic_is_exact(apply):
    values = [-9, -8, -1, 0, 7, 2**62 + 7]
    assert apply(lambda x: floor_div(x, 8), "bigint", values) == [
        value // 8 for value in values
    ]
    assert apply(n_pairs, "bigint", [0, 1, 2, 3 * 10**9]) == [
        0,
        0,
        1,
        4499999998500000000,
    ]


def test_utc_hour_and_date_ignore_session_timezone(apply):
    micros = [-1, 86_399_999_999]
    hours = apply(
        lambda x: F.unix_seconds(utc_hour(F.timestamp_micros(x))), "bigint", micros
    )
    dates = apply(lambda x: utc_date(F.timestamp_micros(x)), "bigint", micros)
    assert hours == [-3600, 82_800]
    assert list(map(str, dates)) == ["1969-12-31", "1970-01-01"]


def test_sampling_hash_is_stable_across_releases(apply):
    assert apply(lambda x: sampling_hash(21, "x", x, F.lit(0)), "string", ["tiny"]) == [
        608394323176007793
    ]
