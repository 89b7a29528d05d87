"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelkit.functions.periods import Span
from panelkit.operators import smoothing
from panelkit.operators.checks import find_duplicate_periods
from panelkit.operators.concentration import compute_concentration, histogram
from panelkit.operators.graph import connected_components, build_single_edit_edges
from panelkit.operators.groups import attach, top_k_per_group
from panelkit.operators.neighbours import NeighbourSearch
from panelkit.operators.ordering import with_next, with_running_totals
from panelkit.operators.profile import approximate_profile, exact_profile
from panelkit.operators.raking import fit_column_factors
from panelkit.operators.series import fill_gaps, lagged_totals, period_coverage
from panelkit.operators.shifts import detect_level_shifts
from panelkit.operators.suite import WARN, Check, CheckResult, run_checks
from panelkit.session import create_local_dataframe
from tests.compare import collect_row_multiset

ENTRIES_SCHEMA = "entries array<struct<position: int, value: bigint>>"


def to_sparse_entries(vector):
    return [
        {"position": i, "value": int(value)} for i, value in enumerate(vector) if value
    ]


@pytest.fixture
def skewed(spark, setting):
    """Return skewed data where a hot key (~50%) and the null key (~25%) both span partitions."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    keys = ["hot", "hot", None]
    rows = [
        (rng.choice([*keys, f"k{rng.randrange(60)}"]), i, rng.choice([1, 5, 5, -2, 30]))
        for i in range(2000)
    ]
    return create_local_dataframe(spark, rows, "key string, turn int, n bigint")


def test_running_totals_match_window_functions(skewed):
    order_by = [F.desc("n"), "turn"]
    window = Window.partitionBy("key")
    expected = skewed.select(
        "turn",
        F.row_number().over(window.orderBy(*order_by)),
        F.sum("n").over(window.orderBy(*order_by)),
        F.count("*").over(window),
    )
    actual = with_running_totals(
        skewed, ["key"], order_by, {"rows": F.lit(1), "mass": F.col("n")}
    )
    assert collect_row_multiset(
        actual.select("turn", "running_rows", "running_mass", "total_rows")
    ) == collect_row_multiset(expected)


def test_with_next_matches_window_lead(skewed):
    df = skewed.withColumn("n", F.nullif("n", F.lit(5)))
    expected = df.select(
        "*", F.lead("n").over(Window.partitionBy("key").orderBy("turn"))
    )
    assert collect_row_multiset(
        with_next(df, ["key"], ["turn"], "n")
    ) == collect_row_multiset(expected)


def test_attach_uses_null_safe_join(skewed):
    expected = skewed.select("*", F.count("*").over(Window.partitionBy("key")))
    assert collect_row_multiset(
        attach(skewed, skewed.groupBy("key").count(), ["key"])
    ) == collect_row_multiset(expected)


def test_top_k_returns_k_rows_despite_ties(skewed):
    top_df = top_k_per_group(skewed.filter("key = 'hot'"), ["key"], [F.desc("n")], 3)
    assert collect_row_multiset(top_df.select("n", "place")) == Counter(
        [(30, 1), (30, 2), (30, 3)]
    )


def test_fill_gaps_keeps_duplicates_and_flags_observed_rows(spark):
    rows = [("a", 1, 0, "x"), ("a", 1, 7, "y"), ("a", 3, None, "z")]
    rows += [("b", 9, 5, "out of the span"), (None, 2, 5, "without a key")]
    df = create_local_dataframe(spark, rows, "key string, t int, n bigint, note string")
    dense_df = fill_gaps(df, ["key"], "t", "n", Span(1, 3), observed="seen")
    retained_rows = [
        ("a", 1, 0, "x", True),
        ("a", 1, 7, "y", True),
        ("a", 3, 0, "z", False),
    ]
    gaps = [("a", 2), *product(["b", None], [1, 2, 3])]
    assert collect_row_multiset(dense_df) == Counter(
        retained_rows + [(*gap, 0, None, False) for gap in gaps]
    )


def test_distinct_period_count_is_exact_over_full_integer_range(spark):
    periods = [-(2**31), -65, -64, -1, 0, 0, 63, 64, 64, 2**31 - 1, None]
    df = create_local_dataframe(
        spark, [("a", t) for t in periods] + [("b", None)], "key string, t int"
    )
    expected = [("a", 11, -(2**31), 2**31 - 1, 8), ("b", 1, None, None, 0)]
    assert collect_row_multiset(period_coverage(df, ["key"], "t")) == Counter(expected)


@pytest.mark.parametrize("max_suspects", [0, 1000])
def test_duplicate_detection_has_no_false_negatives_or_positives(spark, max_suspects):
    rng = random.Random(max_suspects)
    keys = product(["x", None], ["x", None], [None, *range(-70, 70)])
    rows = [key for key in keys for _ in range(rng.choice([0, *[1] * 40, 2, 3]))]
    rows += [(None, None, None)] * 2
    df = create_local_dataframe(spark, rows, "a string, b string, t int")
    expected = [(*key, n) for key, n in Counter(rows).items() if n > 1]
    assert collect_row_multiset(
        find_duplicate_periods(df, ["a", "b", "t"], "t", max_suspects)
    ) == Counter(expected)


def test_lagged_totals_extend_past_end_of_series(spark):
    df = create_local_dataframe(
        spark, [("a", 1, 2), ("a", 1, 3), ("a", 2, 7)], "key string, t int, n int"
    )
    expected = [
        ("a", 1, 5, 0, 0),
        ("a", 2, 7, 5, 0),
        ("a", 3, 0, 7, 5),
        ("a", 4, 0, 0, 7),
    ]
    assert collect_row_multiset(lagged_totals(df, ["key"], "t", "n", 2)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "k, cover", [(10, Fraction(1, 2)), (2, Fraction(9, 10)), (1, Fraction(1))]
)
def test_concentration_matches_brute_force_ranking(spark, k, cover):
    rng = random.Random(k)
    groups = [[5] * 12, list(range(5, 65, 5)), [5, -5], [0], [2**31 - 1] * 7]
    groups += [
        rng.choices([-20, -5, 0, 5, 5, 10, 15], k=rng.randint(1, 25))
        for _ in range(300)
    ]
    rows = [(group_id, n) for group_id, counts in enumerate(groups) for n in counts]
    bins_df = histogram(
        create_local_dataframe(spark, rows, "g int, n bigint"), ["g"], "n"
    )
    actual = sorted(compute_concentration(bins_df, ["g"], k, cover).collect())
    for counts, row in zip(groups, actual, strict=True):
        ranked, total = sorted(counts, reverse=True), sum(counts)
        expected_metrics = (None, None, None)
        if total:
            covered = [
                Fraction(running_total, total) >= cover
                for running_total in accumulate(ranked)
            ]
            effective_count = pytest.approx(
                total**2 / sum(n * n for n in counts), rel=1e-14
            )
            expected_metrics = (
                sum(ranked[:k]) / total,
                covered.index(True) + 1,
                effective_count,
            )
        assert row[1:] == (len(counts), total, *expected_metrics)


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component, omitting self-mappings."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_of_long_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    cycle_nodes = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(range(500), range(1, 501)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *((2999, spoke) for spoke in range(2000, 2500)),
        *((rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)),
        (9000, 9000),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_row_multiset(actual) == Counter(
        find_connected_components(edges).items()
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(3)
    random_texts = {
        "".join(rng.choices("ABÉ😀 ", k=rng.randint(3, 6))) for _ in range(300)
    }
    texts = sorted(random_texts | {"", "Z", "XY", "YX", "Q" * 400, "Q" * 399 + "R"})
    df = create_local_dataframe(spark, enumerate(texts), "node int, text string")
    edges = build_single_edit_edges(df, "node", "text").collect()
    pairs = combinations(range(len(texts)), 2)
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert find_connected_components(edges) == find_connected_components(
        (a, b) for a, b in pairs if is_one_edit_apart(texts[a], texts[b])
    )


def test_raking_converges_on_badly_scaled_matrices(spark):
    rng = np.random.default_rng(4)
    sizes = [1, 2, 3, 40] * 10
    seed_matrices = [
        10 ** rng.integers(0, 10, (n, 6)) * (rng.random((n, 6)) < 0.4) for n in sizes
    ]
    row_totals = [10 ** rng.integers(0, 10, n) for n in sizes]
    weights = 10.0 ** rng.integers(0, 9, (len(sizes), 6))
    weights[::3, 1:4] = 0
    rows = [
        (matrix_id, int(total), to_sparse_entries(vector))
        for matrix_id in range(len(sizes))
        for vector, total in zip(seed_matrices[matrix_id], row_totals[matrix_id])
    ]
    df = create_local_dataframe(
        spark, rows, f"matrix int, row_total bigint, {ENTRIES_SCHEMA}"
    )
    factors = fit_column_factors(df, weights)
    for seed_matrix, total, weight, factor in zip(
        seed_matrices, row_totals, weights, factors
    ):
        scaled = np.maximum(seed_matrix, 1) * factor
        column_totals = total @ (scaled / scaled.sum(axis=1, keepdims=True))
        np.testing.assert_allclose(
            column_totals, total.sum() * weight / weight.sum(), rtol=1e-7
        )


def make_noisy_vectors(spark, n_vectors, width):
    rng = np.random.default_rng(5)
    matrix = rng.poisson(0.3, (n_vectors, width))
    matrix[np.arange(n_vectors), rng.integers(0, width, n_vectors)] += 1
    matrix[: n_vectors // 3] = matrix[0]
    rows = [
        ("all", str(vector_id), to_sparse_entries(vector))
        for vector_id, vector in enumerate(matrix)
    ]
    return matrix, create_local_dataframe(
        spark, rows, f"kind string, id string, {ENTRIES_SCHEMA}"
    )


@pytest.mark.parametrize("n_vectors, block_size", [(1500, 64), (600, 8)])
def test_neighbour_search_iterates_to_target_accuracy(spark, n_vectors, block_size):
    matrix, vectors_df = make_noisy_vectors(spark, n_vectors, 30)
    search = NeighbourSearch(width=30, block_size=block_size, first_orders=1)
    neighbours = search.run(vectors_df, pool="kind", item="id").collect()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_similarities = -np.sort(
        -(unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))), axis=1
    )
    within_tolerance = [
        row.similarity >= exact_similarities[int(row.id), row.place - 1] - 0.05
        for row in neighbours
    ]
    assert len(neighbours) == 5 * len(matrix)
    assert np.mean(within_tolerance) >= 0.95


def test_shift_detection_locates_steps_and_spikes_and_ignores_drift(spark):
    rng = np.random.default_rng(6)
    years = np.arange(1900, 2026)
    signals = {f"drift {n}": np.exp(-0.003 * (years - 1900)) for n in range(20)}
    signals["step"] = np.where(years < 1946, 0.8, 0.95)
    signals["two steps"] = np.where((years >= 1970) & (years < 2012), 0.7, 0.9)
    signals["spike"] = np.where(years == 1987, 2.0, 1.0)
    rows = [
        (key, int(year), float(value))
        for key, signal in signals.items()
        for year, value in zip(years, signal * rng.lognormal(0, 0.01, len(years)))
    ]
    rows += [("flat", int(year), 1.0) for year in years]
    rows += [("short", 1900, 1.0), ("nil", 1900, 0.0)]
    series_df = create_local_dataframe(spark, rows, "key string, t int, v double")
    assert detect_level_shifts(
        series_df.withColumn("n", F.lit(20)), ["key"], "t", "v", "n"
    ).isEmpty()
    shifts_df = detect_level_shifts(
        series_df.withColumn("n", F.lit(10**6)), ["key"], "t", "v", "n"
    )
    assert sorted(collect_row_multiset(shifts_df.select("key", "t", "shape"))) == [
        ("spike", 1987, "spike"),
        ("step", 1946, "step"),
        ("two steps", 1970, "step"),
        ("two steps", 2012, "step"),
    ]


def test_smoothing_outperforms_naive_forecast_on_noise(spark):
    rng = np.random.default_rng(7)
    schema = ", ".join(f"{name} bigint" for name in ["n", *smoothing.LAGS])
    train_df, test_df = (
        create_local_dataframe(spark, rng.poisson(40, (2000, 6)).tolist(), schema)
        for _ in "12"
    )
    forecasts_df = smoothing.predict(test_df, smoothing.fit(train_df, "n"))
    assert (
        forecasts_df.selectExpr(
            "sum(abs(predicted - n)) / sum(abs(lag_1 - n))"
        ).first()[0]
        < 0.85
    )


def test_profiles_accept_any_column_name_and_type(spark):
    rows = [(2**31 - 1, 9.5), (2**31 - 2, 10.5), (2**31 - 3, None)]
    df = create_local_dataframe(spark, rows, "a int, b double").toDF(
        "it's `a`.b", "value"
    )
    exact_stats = {row.column_name: row for row in exact_profile(df).collect()}
    assert (exact_stats["it's `a`.b"].stddev, exact_stats["it's `a`.b"].q50) == (
        1.0,
        2**31 - 2,
    )
    assert (exact_stats["value"].min_value, exact_stats["value"].max_value) == (
        "9.5",
        "10.5",
    )
    assert exact_profile(df.select("value")).first().q50 is None
    assert [row.approx_distinct for row in approximate_profile(df).collect()] == [3, 2]


def test_checks_on_same_dataframe_run_in_single_pass(spark):
    calls = []

    def identity_spy(df):
        calls.append(df)
        return df

    checks = [
        Check("odd", identity_spy, "count_if(id % 2 = 1)"),
        Check("large", lambda df: df.filter("id > 7"), severity=WARN),
        Check("negative", identity_spy, "sum(IF(id < 0, 1, NULL))"),
    ]
    results = run_checks(spark, checks, spark.range(10))
    assert [(r.name, r.violations, r.status) for r in results] == [
        ("odd", 5, "fail"),
        ("large", 2, "warn"),
        ("negative", 0, "pass"),
    ]
    assert len(calls) == 1
    assert CheckResult("later", WARN).status == "skipped"
