"""Test column expressions against plain Python equivalents."""

import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelkit.functions import numbers, text
from panelkit.functions.periods import Span, decade, consecutive_runs
from panelkit.session import create_local_dataframe
from tests.compare import fold, initial
from tests.tables import EDGE_CASE_NAMES, EDGE_CASE_YEARS


def evaluate_column(spark, column, values, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_integer_parsing_accepts_only_sign_digits_and_surrounding_spaces(spark):
    def parse(year):
        matched = year is not None and re.fullmatch(" *[+-]?[0-9]+ *", year)
        return int(year) if matched and -(2**31) <= int(year) < 2**31 else None

    years = [
        *EDGE_CASE_YEARS,
        "1950",
        "0999",
        " 195",
        "\n195",
        "195?",
        "195\x7f",
        "-195",
        "0" * 40 + "7",
    ]
    assert evaluate_column(spark, F.expr(text.integer_sql("x")), years) == list(
        map(parse, years)
    )


def test_recode_returns_null_for_unknown_codes_and_escapes_literals(spark):
    recode = F.expr(text.recode_sql("x", {"1": "M", "it's": "back\\slash"}))
    assert evaluate_column(spark, recode, ["1", "it's", " 1", None]) == [
        "M",
        "back\\slash",
        None,
        None,
    ]


def test_full_match_anchors_all_alternatives_and_rejects_trailing_newline(spark):
    codes = ["11", "2A", "11\n", "111", "x2A", None]
    matches = evaluate_column(spark, text.full_match("x", "[0-9]{2}|2[AB]"), codes)
    assert matches == [True, True, False, False, False, None]


def test_name_normalization_matches_unicode_reference(spark):
    letters = [
        chr(code) for code in range(0x2000) if unicodedata.decomposition(chr(code))
    ]
    names = [name for name in EDGE_CASE_NAMES if name is not None] + letters
    assert evaluate_column(spark, text.normalize_name("x"), names) == list(
        map(fold, names)
    )
    assert evaluate_column(spark, text.normalize_initial("x"), names) == list(
        map(initial, names)
    )


def test_normalize_initial_strips_only_accents(spark):
    names = ["ÇA", "élodie", "ŒDIPE", "ßEN", "'A", ""]
    assert evaluate_column(spark, text.normalize_initial("x"), names) == [
        "C",
        "E",
        "Œ",
        "SS",
        "'",
        "_",
    ]


def test_violates_rounding_flags_non_multiples_and_non_positive_counts(spark):
    flags = evaluate_column(
        spark, numbers.violates_rounding("x", 5), [5, 10, 7, 0, -5, None], "bigint"
    )
    assert flags == [False, False, True, True, True, None]


def test_floor_power_of_ten_avoids_logarithm_rounding_errors(spark):
    powers = evaluate_column(
        spark, numbers.floor_power_of_ten("x"), [1, 9, 1000, 10**18 - 1], "bigint"
    )
    assert powers == [1, 1, 1000, 10**17]


def test_gap_equal_to_threshold_is_within_bounds(spark):
    scale = 10**16
    rows = [
        (100 * scale, 85 * scale),
        (100 * scale, 85 * scale - 1),
        (100, 101),
        (100, None),
    ]
    df = create_local_dataframe(spark, rows, "whole bigint, part bigint")
    results = df.select(
        numbers.gap_out_of_bounds("whole", "part", Decimal("0.15"))
    ).collect()
    assert [row[0] for row in results] == [False, True, True, None]


def test_span_rejects_end_before_start():
    with pytest.raises(ValueError):
        Span(2000, 1999)


def test_bitmap_sets_only_in_range_periods_across_word_boundaries(spark):
    span = Span(-3, 130)
    in_range = [-3, 0, 60, 61, 124, 125, 130]
    rows = [(period,) for period in [*in_range, *in_range, -4, 131, 2**31 - 1, None]]
    bitmap_df = create_local_dataframe(spark, rows, "p int").agg(
        span.bitmap("p").alias("bits")
    )
    marked_periods = F.filter(
        Span(-200, 300).spine(), lambda period: span.marked("bits", period)
    )
    assert bitmap_df.select(marked_periods).first()[0] == in_range


def test_consecutive_runs_and_decades(spark):
    runs = evaluate_column(
        spark, consecutive_runs("x"), [[], [4], [1, 2, 3, 7, 9, 10]], "array<int>"
    )
    assert runs == [[], [(4, 4)], [(1, 3), (7, 7), (9, 10)]]
    assert evaluate_column(spark, decade("x"), [1900, 1999, -5], "int") == [
        1900,
        1990,
        -10,
    ]
