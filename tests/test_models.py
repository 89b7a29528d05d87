"""Tests for the marts and their quality checks, using an edition small enough to verify by hand."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from panelkit.edition import edition_years
from panelkit.functions.periods import Span
from panelkit.operators.suite import run_checks
from panelkit.plans import invariants, marts
from panelkit.plans.quality import CHECKS, EditionModels, build_quality_report
from panelkit.plans.staging import CELL_KEYS, published, stage_raw_counts
from panelkit.session import create_local_dataframe
from panelkit.sources.scratch import eager_checkpoint
from panelkit.sources.tables import COUNTS_SCHEMA
from tests.compare import collect_row_multiset
from tests.tables import make_clean_edition

YEARS = edition_years(1902)


@pytest.fixture(scope="module")
def staged(spark):
    return eager_checkpoint(
        stage_raw_counts(
            create_local_dataframe(spark, make_clean_edition(), COUNTS_SCHEMA)
        ).coalesce(1)
    )


@pytest.fixture(scope="module")
def sound_tables(staged):
    models = EditionModels(
        staged, YEARS, lambda name, df: eager_checkpoint(df.coalesce(1))
    )
    return {
        "stage_counts": staged,
        "national_series": models.series(),
        "yearly_diversity": models.diversity(),
        "regional_gap": models.gap(),
    }


def test_national_series_fills_missing_years(staged):
    series = marts.national_series(staged, YEARS).collect()
    assert Counter(row.published for row in series) == {True: 17, False: 10}
    assert ("ÉLODIE", "F", 1900, 25, 2, True, 0.25) in series
    assert ("ÉLODIE", "F", 1901, 0, None, False, 0.0) in series


def test_yearly_diversity(staged):
    assert sorted(marts.yearly_diversity(published(staged, YEARS)).collect()) == [
        (1900, "F", 4, 100, 1.0, 1, 200 / 69),
        (1900, "M", 1, 30, 1.0, 1, 1.0),
        (1901, "F", 2, 50, 1.0, 1, 25 / 17),
        (1901, "M", 4, 100, 1.0, 2, 50 / 13),
        (1902, "F", 3, 100, 1.0, 2, 200 / 71),
        (1902, "M", 3, 50, 1.0, 1, 50 / 19),
    ]


def test_regional_gap(staged):
    assert sorted(marts.regional_gap(staged).collect()) == [
        (1900, 130, 120, 1 / 13),
        (1901, 150, 140, 1 / 15),
        (1902, 150, 140, 1 / 15),
    ]


def test_clean_edition_passes_all_blocking_checks(staged):
    report = build_quality_report(staged, YEARS)
    assert report.count() == 39
    assert report.filter("status != 'pass'").collect() == [
        ("stage_counts", "check_regional_gap", "warn", 2, "warn")
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_random_valid_edition_passes_checks_and_gap_filling_is_reversible(
    spark, n_partitions
):
    rng = random.Random(n_partitions)
    years = edition_years(1970)
    cells = product("12", "ABCDEFGHIJKLMNOP", range(years.first, years.last + 1))
    rows = [
        (
            sex,
            name,
            str(year),
            "FRANCE",
            "F",
            5 * rng.randint(1, 10 ** rng.randrange(7)),
            None,
        )
        for sex, name, year in cells
        if name == "A" or rng.random() < 0.6
    ]
    rows += [(*row[:3], "REG", "11", *row[5:]) for row in rows]
    staged = stage_raw_counts(
        create_local_dataframe(spark, rows, COUNTS_SCHEMA).repartition(n_partitions)
    )
    assert build_quality_report(staged, years).filter("status != 'pass'").isEmpty()
    columns = ["name", "sex", "year", "births"]
    series_df = marts.national_series(staged, years)
    national_df = staged.filter("level = 'FRANCE'")
    assert collect_row_multiset(
        series_df.filter("published").select(columns)
    ) == collect_row_multiset(national_df.select(columns))


def test_late_added_zone_must_start_in_expected_year(spark):
    rows = [
        ("REG", "06", 2012),
        ("DEP", "976", 2011),
        ("DEP", "976", 2012),
        ("DEP", "06", 2012),
    ]
    zones_df = create_local_dataframe(
        spark, rows, "level string, zone string, year int"
    )
    assert collect_row_multiset(
        invariants.broken_zones(zones_df, Span(2010, 2012))
    ) == Counter(
        [("DEP", "976", 2011, 2012, 2, 2012), ("DEP", "06", 2012, 2012, 1, 2010)]
    )


# Synthetic duplicates covering null keys, conflicting counts and a catch-all name.
EDGE_CASE_CELLS = [
    *[("2", None, "1900", "REG", "11", 5, 1)] * 2,
    *[("2", "_RARES", "1900", "REG", "11", 7, 1)] * 3,
    *[(None, "ANA", "XXXX", None, None, births, None) for births in (None, -5)],
    *[
        ("1", "", year, "REG", "11", 5, 1)
        for year in ("1900", " 1900", "+1900", "1901")
    ],
    *[("1", "LUC", year, "REG", "11", 5, 1) for year in ("0", None)],
    ("1", None, "1901", "REG", "11", 5, 1),
]


@pytest.mark.parametrize("max_share", [0, 1])
@pytest.mark.parametrize(
    "rows", [[], make_clean_edition(), make_clean_edition() + EDGE_CASE_CELLS]
)
def test_shared_scan_preserves_summary_and_duplicates(
    spark, monkeypatch, rows, max_share
):
    monkeypatch.setattr(invariants, "MAX_DOUBTFUL_SHARE", max_share)
    staged = stage_raw_counts(create_local_dataframe(spark, rows, COUNTS_SCHEMA))
    summary_df, duplicates_df = invariants.summarize_and_find_duplicates(staged)
    assert collect_row_multiset(summary_df) == collect_row_multiset(
        invariants.summarize_staged(staged)
    )
    key_counts = collect_row_multiset(staged.select(CELL_KEYS))
    assert collect_row_multiset(duplicates_df) == Counter(
        (*key, n) for key, n in key_counts.items() if n > 1
    )
    summary_rows = summary_df.collect()
    staged_rows = staged.collect()
    for column in invariants.STAGED_REQUIRED_COLUMNS:
        assert sum(row[f"null_{column}"] for row in summary_rows) == sum(
            row[column] is None for row in staged_rows
        )


def replace_values(column, value, condition="year = 1901"):
    return lambda df: df.withColumn(
        column, F.expr(f"IF({condition}, {value}, {column})")
    )


def drop_rows(condition):
    return lambda df: df.filter(f"NOT ({condition})")


def duplicate_rows(condition):
    return lambda df: df.union(df.filter(condition))


# Synthetic fault injection cases: (model, check name, fault the check must detect).
FAULT_CASES = [
    *(
        (
            model,
            check.name,
            replace_values(check.name.removeprefix("not_null_"), "NULL"),
        )
        for model, checks in CHECKS.items()
        for check in checks
        if check.name.startswith("not_null_")
    ),
    ("stage_counts", "accepted_sex", replace_values("sex", "'X'")),
    ("stage_counts", "accepted_level", replace_values("level", "'CITY'")),
    ("stage_counts", "check_grain", duplicate_rows("name = 'EMMA'")),
    ("stage_counts", "check_multiples_of_five", replace_values("births", "7")),
    ("stage_counts", "check_multiples_of_five", replace_values("births", "0")),
    (
        "stage_counts",
        "check_continuous_years",
        drop_rows("level = 'REG' AND year = 1901"),
    ),
    (
        "stage_counts",
        "check_continuous_years",
        drop_rows("level = 'REG' AND year = 1902"),
    ),
    ("stage_counts", "check_zone_coverage", drop_rows("level = 'DEP' AND year = 1900")),
    (
        "stage_counts",
        "check_zone_codes",
        replace_values("zone", "'2A'", "level = 'REG'"),
    ),
    ("stage_counts", "check_zone_codes", replace_values("zone", "zone || chr(10)")),
    ("stage_counts", "check_no_bucket_names", replace_values("name", "'_OTHER'")),
    (
        "stage_counts",
        "check_regional_gap",
        replace_values("births", "2 * births", "level = 'REG'"),
    ),
    ("national_series", "accepted_sex", replace_values("sex", "'X'")),
    (
        "national_series",
        "check_series_complete",
        drop_rows("name = 'EMMA' AND year = 1901"),
    ),
    ("national_series", "check_series_complete", replace_values("year", "1902")),
    (
        "national_series",
        "check_births_conserved",
        replace_values("births", "births + 5"),
    ),
    ("national_series", "check_births_conserved", replace_values("published", "true")),
    ("national_series", "check_births_conserved", drop_rows("year = 1901")),
    (
        "national_series",
        "check_shares_sum_to_one",
        replace_values("share", "share / 2"),
    ),
    ("yearly_diversity", "accepted_sex", replace_values("sex", "'X'")),
    ("yearly_diversity", "check_diversity_coherent", duplicate_rows("year = 1901")),
    ("yearly_diversity", "check_diversity_coherent", drop_rows("year = 1901")),
    (
        "yearly_diversity",
        "check_diversity_coherent",
        replace_values("births", "births + 5"),
    ),
    (
        "yearly_diversity",
        "check_diversity_coherent",
        replace_values("effective_names", "n_names + 1"),
    ),
    ("regional_gap", "unique_year", duplicate_rows("year = 1901")),
]


def test_every_check_has_a_fault_case():
    checks = {
        (model, check.name)
        for model, model_checks in CHECKS.items()
        for check in model_checks
    }
    assert {(model, name) for model, name, _ in FAULT_CASES} == checks


@pytest.mark.parametrize(
    "model, name, fault", FAULT_CASES, ids=[f"{m}.{n}" for m, n, _ in FAULT_CASES]
)
def test_check_detects_injected_fault(spark, sound_tables, model, name, fault):
    tables = {**sound_tables, model: fault(sound_tables[model])}
    models = EditionModels(
        tables["stage_counts"], YEARS, lambda table_name, df: tables[table_name]
    )
    [result] = run_checks(
        spark, [check for check in CHECKS[model] if check.name == name], models
    )
    baseline_violations = 2 if name == "check_regional_gap" else 0
    assert result.violations > baseline_violations
