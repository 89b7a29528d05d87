"""Tests for query behaviour beyond the reference SQL: ordering, warnings, hand-computed values."""

import pytest

from panelkit.edition import edition_years
from panelkit.plans.diversity import rank_bounds
from panelkit.plans.exploration import explore
from panelkit.plans.geography import find_unexplained_gaps
from panelkit.plans.trends import compute_zero_filled_shares
from panelkit.queries import checks, exploration, runs
from panelkit.session import create_local_dataframe
from panelkit.sources.tables import COUNTS_SCHEMA, SCHEMAS
from tests.tables import make_clean_edition

STAGED_SCHEMA = "name string, sex string, year int, level string, births bigint"


@pytest.mark.parametrize("query", [exploration.name_history, exploration.year_leaders])
def test_lookups_sort_by_year_then_sex_with_nulls_last(spark, odd_dir, query):
    sort_keys = [(row.periode, row.sexe) for row in query(spark, odd_dir).collect()]
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(
        sort_keys, key=lambda key: [(value is None, value) for value in key]
    )


@pytest.mark.parametrize("name, known", [('"Q"\\', True), ("' OR '' = '", False)])
def test_name_lookup_treats_special_characters_as_literals(spark, odd_dir, name, known):
    assert exploration.name_history(spark, odd_dir, name).isEmpty() != known


@pytest.mark.parametrize(
    "query, warning",
    [
        (checks.check_regional_gap, "implausible"),
        (runs.summarize_run_logs, "were not builds"),
    ],
)
def test_warning_is_logged_only_for_anomalous_data(
    spark, odd_dir, empty_dir, caplog, query, warning
):
    query(spark, empty_dir)
    assert warning not in caplog.text
    query(spark, odd_dir)
    assert warning in caplog.text


def test_explore_samples_ten_source_rows(spark):
    sample = explore(
        create_local_dataframe(spark, make_clean_edition(), COUNTS_SCHEMA)
    ).sample
    assert len(set(sample)) == 10 and set(sample) < set(make_clean_edition())


def test_rank_bounds_overlap_only_within_combined_rounding_error(spark):
    counts = {"A": 20, "B": 15, "C": 15, "D": 11, "E": 5}
    rows = [(name, "F", 2000, "FRANCE", births) for name, births in counts.items()]
    actual = rank_bounds(create_local_dataframe(spark, rows, STAGED_SCHEMA)).collect()
    bounds_by_name = {row.name: (row.best_place, row.worst_place) for row in actual}
    assert bounds_by_name == {
        "A": (1, 1),
        "B": (2, 4),
        "C": (2, 4),
        "D": (2, 4),
        "E": (5, 5),
    }


def test_gap_exceeding_two_births_per_count_is_unexplained(spark):
    # With three regions, the national count may be up to 8 above their sum or 4 below a single one.
    totals = {"FITS": (20, 15), "LACKS": (30, 20), "EXCEEDS": (10, 15)}
    rows = [
        (name, "F", 2000, level, births)
        for name, level_totals in totals.items()
        for level, births in zip(["FRANCE", "REG"], level_totals)
    ]
    regions = [
        ("REG", str(n), "F", None, start_year)
        for n, start_year in enumerate([1900] * 3 + [2012])
    ]
    zones_df = create_local_dataframe(spark, regions, SCHEMAS["geo_zones"])
    actual = find_unexplained_gaps(
        create_local_dataframe(spark, rows, STAGED_SCHEMA), zones_df
    ).collect()
    assert {row.name: row.excess for row in actual} == {"LACKS": 2, "EXCEEDS": -1}


def test_series_without_published_years_count_as_fully_zero_filled(spark):
    cells = [("A", "F", 1900, 5)] * 2 + [("B", "F", 1899, 5), ("C", "M", 1901, None)]
    rows = [(*cell[:3], "FRANCE", cell[3]) for cell in [*cells, ("D", None, 1900, 5)]]
    assert set(
        compute_zero_filled_shares(
            create_local_dataframe(spark, rows, STAGED_SCHEMA), edition_years(1903)
        ).collect()
    ) == {
        ("F", 2, 1, 7, 7 / 8),
        ("M", 1, 0, 4, 1.0),
        (None, 1, 0, 4, 1.0),
        ("all", 4, 1, 15, 15 / 16),
    }
