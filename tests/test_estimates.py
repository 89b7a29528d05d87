"""Test queries with no SQL equivalent against brute-force results or known ground truth."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from panelkit.plans.breaks import series_breaks
from panelkit.plans.registry import evaluate_diversity_estimate, estimate_diversity
from panelkit.plans.trends import (
    backtest_forecasts,
    cluster_generations,
    find_similar_curves,
)
from panelkit.queries import exploration, registry, spelling, trends
from panelkit.queries.inputs import (
    NATIONAL_SQL,
    STAGED_SQL,
    ZONED_SQL,
    load_national_counts,
)
from panelkit.session import create_local_dataframe
from panelkit.sources.tables import SCHEMAS
from tests.compare import collect_row_multiset, fold, run_sql, fetch_sql_rows

COUNTS_SCHEMA = (
    "level string, zone string, name string, sex string, year int, births bigint"
)


def load_birth_time_series(data_dir):
    """Return national births per (name, sex) as a 130-year array starting in 1900."""
    series = defaultdict(lambda: np.zeros(130, np.int64))
    for name, sex, year, _, births in fetch_sql_rows(NATIONAL_SQL, data_dir):
        series[name, sex][year - 1900] = births
    return dict(series)


def test_accent_variants_are_grouped(spark, data_dir):
    groups = defaultdict(list)
    for (name, sex), curve in load_birth_time_series(data_dir).items():
        groups[fold(name), sex].append((-int(curve.sum()), name))
    expected = []
    for key, spellings in groups.items():
        (neg_max, top_spelling), neg_total = min(spellings), sum(
            births for births, _ in spellings
        )
        if len(spellings) > 1:
            expected.append(
                (*key, len(spellings), -neg_total, top_spelling, neg_max / neg_total)
            )
    assert collect_row_multiset(
        spelling.accent_variant_groups(spark, data_dir)
    ) == Counter(expected)


def test_approx_profile_is_close_to_exact_profile(spark, data_dir):
    table = run_sql("FROM name_counts", data_dir)
    profile = exploration.profile_columns_approx(spark, data_dir).collect()
    assert [row.column_name for row in profile] == table.column_names
    for row in profile:
        column = table[row.column_name]
        values = sorted(column.drop_null().to_pylist())
        min_max = (str(values[0]), str(values[-1])) if values else (None, None)
        assert row[1:5] == (len(column), column.null_count, *min_max)
        assert abs(row.approx_distinct - len(set(values))) <= 0.03 * len(set(values))
        if not values or isinstance(values[0], str):
            assert row[-3:] == (None, None, None)
            continue
        for quartile, fraction in zip(row[-3:], (0.25, 0.5, 0.75)):
            low, high = (
                values[int((fraction + error) * len(values))]
                for error in (-0.005, 0.005)
            )
            assert low <= quartile <= high and quartile in values


def test_approx_distinct_names_are_within_tolerance(spark, data_dir):
    rows = fetch_sql_rows(
        f"SELECT level, zone, year // 10 * 10, count(*), list(DISTINCT name) FROM ({STAGED_SQL})"
        " WHERE name || level || zone IS NOT NULL AND year BETWEEN 1900 AND 2025 GROUP BY ALL",
        data_dir,
    )
    estimates = sorted(exploration.approx_distinct_names(spark, data_dir).collect())
    seen_names = defaultdict(set)
    for (*expected, names), row in zip(sorted(rows), estimates, strict=True):
        seen_names[row.level, row.zone].update(names)
        assert list(row[:4]) == expected
        for estimate, exact in zip(
            row[4:], (len(names), len(seen_names[row.level, row.zone]))
        ):
            assert abs(estimate - exact) <= 0.03 * exact


def test_similar_curves_approximate_exact_nearest_neighbours(spark, data_dir):
    vectors = {
        key: curve / np.linalg.norm(curve)
        for key, curve in load_birth_time_series(data_dir).items()
    }
    neighbours = defaultdict(list)
    for row in sorted(trends.similar_name_curves(spark, data_dir).collect()):
        neighbours[row.name, row.sex].append(row)
    is_close = [True]
    for (name, sex), vec in vectors.items():
        exact = {
            key[0]: vec @ vectors[key]
            for key in vectors
            if key[1] == sex and key[0] != name
        }
        rows = neighbours.pop((name, sex), [])
        cosines = [row.similarity for row in rows]
        assert [row.place for row in rows] == [1, 2, 3, 4, 5][: len(exact)]
        assert len({row.neighbour for row in rows}) == len(rows)
        assert cosines == sorted(cosines, reverse=True)
        assert cosines == pytest.approx(
            [exact[row.neighbour] for row in rows], abs=1e-9
        )
        is_close += [
            a >= b - 0.05 for a, b in zip(cosines, sorted(exact.values(), reverse=True))
        ]
    assert not neighbours
    assert np.mean(is_close) >= 0.95


def test_small_input_returns_all_available_neighbours_and_clusters(spark):
    rows = [("FRANCE", "F", f"GIRL {n}", "F", 1900 + 30 * n, 5) for n in range(4)]
    national_df = create_local_dataframe(
        spark, [*rows, ("FRANCE", "F", "BOY", "M", 1905, 50)], COUNTS_SCHEMA
    )
    assert Counter(row.place for row in find_similar_curves(national_df).collect()) == {
        1: 4,
        2: 4,
        3: 4,
    }
    clusters_df = cluster_generations(national_df).select(
        "peak_decade", "cluster_id", "distance"
    )
    assert sorted(collect_row_multiset(clusters_df)) == [
        (1900, 0, 0),
        (1930, 1, 0),
        (1960, 2, 0),
        (1990, 3, 0),
    ]


def test_clusters_converge_and_are_tighter_than_twenty_year_buckets(spark, data_dir):
    decades = {
        key: curve.reshape(13, 10).sum(axis=1)
        for key, curve in load_birth_time_series(data_dir).items()
    }
    rows = sorted(trends.cluster_name_trajectories(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [
        (*key, totals.sum(), 1900 + 10 * totals.argmax())
        for key, totals in sorted(decades.items())
    ]
    if not rows:
        return
    profiles = np.array([decades[row.name, row.sex] / row.births for row in rows])

    def compute_centroid_distances(labels):
        """Return each profile's distance to its assigned centroid and to the nearest centroid."""
        ids, groups = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [profiles[groups == group].mean(axis=0) for group in range(len(ids))]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distances[np.arange(len(rows)), groups], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(
        [row.cluster_id for row in rows]
    )
    baseline_dist, _ = compute_centroid_distances(
        [row.peak_decade // 20 for row in rows]
    )
    assert {row.cluster_id for row in rows} <= set(range(8))
    np.testing.assert_allclose([row.distance for row in rows], assigned_dist, atol=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.97
    assert np.square(assigned_dist).sum() <= np.square(baseline_dist).sum()


def test_forecasts_cover_the_last_five_years(spark, data_dir):
    expected = [
        (*key, 1900 + t, curve[t], curve[t - 1])
        for key, curve in load_birth_time_series(data_dir).items()
        for t in range(121, 126)
        if curve[t - 5 : t].any()
    ]
    rows = trends.forecast_name_births(spark, data_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert all(0 <= row.predicted < np.inf for row in rows)
    error = sum(abs(row.predicted - row.births) for row in rows)
    assert error <= sum(abs(row.previous_births - row.births) for row in rows)


def test_forecasts_do_not_leak_target_or_future_years(spark, sample_dir):
    national_df = load_national_counts(spark, sample_dir)
    full_result, truncated_result = (
        collect_row_multiset(
            backtest_forecasts(df).filter("year <= 2023").drop("births")
        )
        for df in (national_df, national_df.filter("year < 2023").repartition(5))
    )
    assert full_result == truncated_result


def test_balanced_counts_match_marginals_and_preserve_odds_ratios(spark, data_dir):
    official = defaultdict(dict)
    for year, region, *totals in fetch_sql_rows(
        "SELECT annee, parent_code, sum(garcons), sum(filles)"
        " FROM (SELECT DISTINCT * FROM birth_totals) JOIN geo_zones ON departement = geographie"
        " WHERE niveau_geographique = 'DEP' AND parent_code IS NOT NULL GROUP BY ALL ORDER BY ALL",
        data_dir,
    ):
        for sex, total in zip("MF", totals):
            if total and total > 0:
                official[year, sex][region] = int(total)
    national = defaultdict(dict)
    for name, sex, year, _, births in fetch_sql_rows(NATIONAL_SQL, data_dir):
        national[year, sex][name] = births
    regional = {
        (year, sex, name, zone): births
        for level, zone, name, sex, year, _, births in fetch_sql_rows(
            ZONED_SQL, data_dir
        )
        if level == "REG"
    }
    rows = registry.balance_regional_counts(spark, data_dir).collect()
    estimates = {row[:4]: row.estimate for row in rows}
    assert len(estimates) == len(rows)
    assert all(row.published_births == regional.get(row[:4], 0) for row in rows)
    for cohort in national.keys() & official.keys():
        names, regions = national[cohort], official[cohort]
        key_matrix = [[(*cohort, name, region) for region in regions] for name in names]
        matrix = np.array(
            [[estimates.pop(key) for key in row_keys] for row_keys in key_matrix]
        )
        factors = matrix / [
            [regional.get(key, 1) for key in row_keys] for row_keys in key_matrix
        ]
        weights = np.array(list(regions.values())) / sum(regions.values())
        np.testing.assert_allclose(matrix.sum(axis=1), list(names.values()), rtol=1e-7)
        np.testing.assert_allclose(
            matrix.sum(axis=0), weights * matrix.sum(), rtol=1e-7
        )
        np.testing.assert_allclose(
            factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0]
        )
    assert not estimates


@pytest.mark.parametrize("exponent", [1.6, 1.9, 2.3])
def test_true_diversity_is_recovered_from_a_censored_population(spark, exponent):
    population = np.minimum(np.random.default_rng(8).zipf(exponent, 20_000), 5000)
    rounded = ((population + 2) // 5 * 5).tolist()
    rows = [
        ("FRANCE", "F", str(n), "F", 2000, count)
        for n, count in enumerate(rounded)
        if count
    ]
    totals = [(1, "01", 2000, None, int(population.sum()))] * 2
    [row] = estimate_diversity(
        create_local_dataframe(spark, rows, COUNTS_SCHEMA),
        create_local_dataframe(spark, totals, SCHEMAS["birth_totals"]),
    ).collect()
    effective_names = population.sum() ** 2 / np.square(population).sum()
    assert row.published_names < len(population) / 2
    assert row.names_low <= len(population) <= row.names_high
    assert row.estimated_names == pytest.approx(len(population), rel=0.03)
    assert row.estimated_effective_names == pytest.approx(effective_names, rel=0.01)


def test_diversity_estimate_is_accurate_on_non_power_law_population(spark):
    rng = np.random.default_rng(10)
    population = rng.poisson(rng.lognormal(-1.5, 2, 12_000))
    names = np.repeat(np.arange(len(population)), population).tolist()
    records = [
        (record_id, "2", str(name), 2021) for record_id, name in enumerate(names)
    ]
    records += [*records[:500], (-1, "3", "X", 2021), (-2, "2", None, 2021)]
    [row] = evaluate_diversity_estimate(
        create_local_dataframe(spark, records, SCHEMAS["birth_records"])
    ).collect()
    assert (
        row.names_low
        <= row.true_names
        == np.count_nonzero(population)
        <= row.names_high
    )
    assert row.true_effective_names == pytest.approx(
        len(names) ** 2 / np.square(population).sum()
    )
    assert row.published_names < row.true_names / 2
    assert abs(row.names_error) < 0.05 and abs(row.effective_error) < 0.01


def test_estimated_diversity_is_at_least_published_diversity(spark, data_dir):
    rows = registry.estimate_true_diversity(spark, data_dir).collect()
    expected = fetch_sql_rows(
        f"SELECT year, sex, count(*) FROM ({NATIONAL_SQL}) GROUP BY ALL", data_dir
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    for row in rows:
        if row.estimated_names is not None:
            assert (
                row.published_names
                <= row.names_low
                <= row.estimated_names
                <= row.names_high
            )
            assert row.estimated_effective_names >= row.published_effective_names * (
                1 - 1e-12
            )


@pytest.mark.parametrize("with_nulls", [False, True])
def test_detects_injected_breaks_without_false_positives(spark, with_nulls):
    rng = np.random.default_rng(9)
    counts, totals = [], []
    for year in range(1900, 2026):
        reassigned_births = 2000 * (year >= 1968)
        official = {
            "01": 9000 - reassigned_births,
            "02": 4000 + reassigned_births,
            "03": 3_000_000,
        }
        official |= {"976": 900} if year >= 2012 else {}
        completeness = {zone: rng.normal(0.9, 0.003) for zone in official}
        completeness["01"] -= 0.15 * (year < 1946)
        published = {
            zone: int(official[zone] * completeness[zone]) for zone in official
        }
        national = sum(published.values())
        totals += [
            (int(zone), zone, year, births, 0) for zone, births in official.items()
        ]
        counts += [
            ("DEP", zone, "A", "M", year, births) for zone, births in published.items()
        ]
        counts += [("FRANCE", "F", "A", "M", year, national)]
        counts += [("REG", "11", "A", "M", year, national // 2)] * {
            1987: 2,
            1930: 0,
        }.get(year, 1)
    counts.append(("DEP", "2a", "A", "M", 1950, 5))
    if with_nulls:
        for i in range(0, len(totals), 14):
            null_index = (1, 3, 4)[i // 42 % 3]
            totals[i] = (*totals[i][:null_index], None, *totals[i][null_index + 1 :])
    breaks_df = series_breaks(
        create_local_dataframe(spark, counts, COUNTS_SCHEMA),
        create_local_dataframe(spark, totals, SCHEMAS["birth_totals"]),
    )
    assert sorted(row[:4] for row in breaks_df.collect()) == [
        ("DEP", "01", 1946, "completeness_step"),
        ("DEP", "01", 1968, "weight_step"),
        ("DEP", "02", 1968, "weight_step"),
        ("DEP", "976", 2012, "coverage_starts"),
        ("FRANCE", "F", 2012, "departments_change"),
        ("REG", "11", 1930, "coverage_stops"),
        ("REG", "11", 1931, "coverage_starts"),
        ("REG", "11", 1987, "weight_spike"),
    ]


def test_breaks_ignore_single_missing_or_duplicate_row_but_flag_drop_in_both_sexes(
    spark,
):
    years = range(1900, 2026)
    keys = [(name, sex, year) for name in "ABCD" for sex in "MF" for year in years]
    keys = [key for key in keys if key != ("A", "F", 1930)] + [("B", "M", 1960)]
    counts = [("DEP", "01", *key, 500 if key[2] == 1990 else 1000) for key in keys]
    totals = [(1, "01", year, 4400, 4400) for year in years]
    breaks_df = series_breaks(
        create_local_dataframe(spark, counts, COUNTS_SCHEMA),
        create_local_dataframe(spark, totals, SCHEMAS["birth_totals"]),
    )
    assert [row[:4] for row in breaks_df.collect()] == [
        ("DEP", "01", 1990, "completeness_spike")
    ]


@pytest.mark.parametrize(
    "query", [registry.detect_series_breaks, registry.detect_archive_breaks]
)
def test_breaks_are_unique_and_within_edition_year_range(spark, data_dir, query):
    rows = query(spark, data_dir).collect()
    assert len({row[:4] for row in rows}) == len(rows)
    assert all(1900 < row.year <= 2025 and None not in row[:6] for row in rows)
