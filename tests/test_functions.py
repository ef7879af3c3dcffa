"""Tests that column expressions match their Python and NumPy equivalents."""

import string

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnrisk.features.orders import price_band
from returnrisk.functions.arrays import prefix_scan
from returnrisk.functions.numbers import (
    clip,
    parse_decimal,
    parse_whole,
    round_half_even,
)
from returnrisk.functions.places import clean_state, pad_pin
from returnrisk.functions.randomness import uniform_double
from returnrisk.functions.text import contains_any
from returnrisk.schemas import DOUBLE, TEXT, schema
from returnrisk.scoring.answers import risk_level
from returnrisk.sources.tables import create_literal_table

LETTERS = string.ascii_letters + "éÉßñÑжЖ" + "ज़ो0189" + " \t\n\xa0\u2003&'-._🙂"


def apply_column_function(spark, function, values, data_type=TEXT) -> list:
    df = create_literal_table(
        spark, [(value,) for value in values], schema(value=data_type)
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.text(LETTERS), min_size=20))
def test_clean_state_matches_python_strip_and_title(spark, states):
    assert apply_column_function(spark, clean_state, states) == [
        state.strip().title() for state in states
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(LETTERS, max_size=9), min_size=20))
def test_pad_pin_never_truncates(spark, pins):
    assert apply_column_function(spark, pad_pin, pins) == [
        pin.rjust(6, "0") for pin in pins
    ]


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.text("ab.|(\\ é", max_size=4)),
    st.lists(st.text("ab.|(\\ é"), min_size=20),
)
def test_contains_any_treats_regex_metacharacters_as_literals(spark, words, texts):
    actual = apply_column_function(spark, lambda text: contains_any(text, words), texts)
    assert actual == [any(word in text for word in words) for text in texts]


def test_clean_state_handles_very_long_text(spark):
    states = ["Ab " * 50_000 + "Cd", "a" + " " * 200_000 + "b "]
    assert apply_column_function(spark, clean_state, states) == [
        state.strip().title() for state in states
    ]


def test_round_half_even_matches_numpy(spark):
    values = [3.125, 1.015, 8.345, 2.675, 0.005]
    rounded = apply_column_function(
        spark, lambda value: round_half_even(value, 2), values, DOUBLE
    )
    assert rounded == np.round(values, 2).tolist()


def test_price_band_upper_bounds_are_inclusive(spark):
    prices = [None, -1.0, 0.0, 200.0, 200.01, 500.0, 1000.0, 1001.0]
    bands = [None, None, None, "low", "medium", "medium", "high", "premium"]
    assert apply_column_function(spark, price_band, prices, DOUBLE) == bands


def test_risk_level_lower_bounds_are_inclusive(spark):
    levels = apply_column_function(
        spark, risk_level, [0.15, 0.3, 0.5, 0.6, None], DOUBLE
    )
    assert levels == ["Low", "Medium", "Medium", "High", None]


def test_clip_preserves_nulls(spark):
    clipped = apply_column_function(
        spark, lambda value: clip(value, 0.0, 100.0), [None, -3.0, 120.0], DOUBLE
    )
    assert clipped == [None, 0.0, 100.0]


def test_numeric_parsers_accept_only_plain_decimal_notation(spark):
    texts = [
        " 2.00 ",
        "-7",
        "2.5",
        "9007199254740993",
        "1,250",
        "1e3",
        "5.",
        "1d",
        "४",
        "\t1",
    ]
    assert apply_column_function(spark, parse_decimal, texts) == [
        2.0,
        -7.0,
        2.5,
        2.0**53,
        *[None] * 6,
    ]
    assert apply_column_function(spark, parse_whole, texts) == [
        2,
        -7,
        None,
        2**53 + 1,
        *[None] * 6,
    ]


def test_uniform_double_is_uniform_and_uncorrelated_across_seeds_and_salts(spark):
    random_columns = [
        uniform_double(*key, "id") for key in ((1, "a"), (2, "a"), (1, "b"))
    ]
    values = np.array(spark.range(20_000).select(*random_columns).collect())
    assert 0 <= values.min() and values.max() < 1
    assert np.allclose(
        np.quantile(values, [0.1, 0.5], axis=0), [[0.1], [0.5]], atol=0.015
    )
    assert np.allclose(np.corrcoef(values.T), np.eye(3), atol=0.03)


def test_prefix_scan_matches_numpy_cumsum_for_short_arrays(spark):
    arrays_df = spark.range(40).select(
        F.expr("slice(sequence(1, 40), 1, int(id))").alias("values")
    )
    prefix_sums = prefix_scan(F.col("values"), lambda acc, x: acc + x)
    for values, actual in arrays_df.select("values", prefix_sums).collect():
        assert actual == np.cumsum(values).tolist()
