"""Data quality checks for the staged counts and the analytical tables.

Each check returns the rows or groups that violate its invariant. Several read only a summary,
which lets a whole suite of checks share one scan of a large table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.edition import (
    CATCH_ALL_PREFIX,
    MAX_REGIONAL_GAP,
    NATION,
    ROUNDING_STEP,
    YEARS,
    ZONE_PATTERNS,
)
from panelkit.functions.numbers import gap_out_of_bounds, violates_rounding
from panelkit.functions.periods import Span
from panelkit.operators import checks
from panelkit.operators.hierarchy import reconcile
from panelkit.plans.marts import first_covered_year, compare_national_to_regional
from panelkit.plans.staging import (
    CELL_KEYS,
    COHORT_KEYS,
    SERIES_KEYS,
    ZONE_KEYS,
    filter_by_level,
)
from panelkit.sources.scratch import checkpoint_summary

# Non-nullable columns. Only the publisher's rank is nullable.
STAGED_REQUIRED_COLUMNS = ("sex", "name", "year", "births", "level", "zone")
SERIES_REQUIRED_COLUMNS = ("name", "sex", "year", "births", "published", "share")

# Floating-point tolerance for share sums and diversity indices.
TOLERANCE = 1e-9

# Up to this fraction of rows, duplicate candidates add little overhead to an aggregation task.
MAX_DOUBTFUL_SHARE = 0.05


def _null_count_exprs(columns: Sequence[str], keys: Sequence[str] = ()) -> list[Column]:
    """Build null count aggregates. Grouping keys are constant per group, so reuse ``count(*)``."""
    key_exprs = {name: f"IF({name} IS NULL, count(*), 0)" for name in keys}
    return [
        F.expr(key_exprs.get(name, f"count_if({name} IS NULL)")).alias(f"null_{name}")
        for name in columns
    ]


def summarize_staged(staged: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Count rows, births, nulls and unrounded values per zone, year, sex and ``catch_all`` name.

    Any ``extra_keys`` are added to the grouping keys.
    """
    catch_all = F.when(F.col("name").startswith(CATCH_ALL_PREFIX), F.col("name"))
    return staged.groupBy(
        *ZONE_KEYS, *COHORT_KEYS, catch_all.alias("catch_all"), *extra_keys
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(births) AS births"),
        F.count_if(violates_rounding("births", ROUNDING_STEP)).alias("n_unrounded"),
        *_null_count_exprs(STAGED_REQUIRED_COLUMNS, [*ZONE_KEYS, *COHORT_KEYS]),
    )


def summarize_and_find_duplicates(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`summarize_staged` (checkpointed) and :func:`repeated_cells`.

    Once duplicate candidates are flagged, one scan computes both by grouping each candidate cell
    on its own. If there are many candidates, they are counted separately to use less memory per cell.
    """
    flag_column = checks.DUPLICATE_CANDIDATE_COLUMN
    flagged, candidate_share = checks.mark_duplicate_candidates(
        staged, [*SERIES_KEYS, *ZONE_KEYS], "year", flag_column
    )
    if not 0 < candidate_share <= MAX_DOUBTFUL_SHARE:
        return checkpoint_summary(summarize_staged(staged)), repeated_cells(flagged)
    groups = checkpoint_summary(
        summarize_staged(
            flagged, flag_column, F.expr(f"IF({flag_column}, name, NULL) AS name")
        )
    )
    keys = [*ZONE_KEYS, *COHORT_KEYS, "catch_all"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in groups.drop(*keys, flag_column, "name").columns
    ]
    return checkpoint_summary(groups.groupBy(*keys).agg(*sum_exprs)), repeated_cells(
        groups, "n_rows"
    )


def summarize_series(series: DataFrame) -> DataFrame:
    """Aggregate births, published rows, shares and nulls of the national series by year and sex."""
    return series.groupBy(*COHORT_KEYS).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(births) AS series_births"),
        F.expr("count_if(published) AS series_rows"),
        F.expr("sum(share) AS share_sum"),
        F.expr("min(share) AS share_min"),
        F.expr("max(share) AS share_max"),
        *_null_count_exprs(SERIES_REQUIRED_COLUMNS),
    )


def repeated_cells(staged: DataFrame, weight: str | None = None) -> DataFrame:
    """Find duplicate (name, sex, year, zone) keys. ``weight`` is an optional row count column."""
    return checks.find_duplicate_periods(staged, CELL_KEYS, "year", weight=weight)


def find_unrounded_counts(staged: DataFrame) -> DataFrame:
    """Find rows whose count is not a positive multiple of the rounding step."""
    return staged.filter(violates_rounding("births", ROUNDING_STEP))


def find_catch_all_names(staged: DataFrame) -> DataFrame:
    """Find catch-all buckets of rare names, which would change the meaning of every total."""
    return checks.find_prefixed_values(staged, "name", CATCH_ALL_PREFIX)


def find_invalid_zone_codes(counts: DataFrame) -> DataFrame:
    """Find zone codes that do not match the pattern for their level."""
    return checks.find_invalid_codes(counts, "level", "zone", ZONE_PATTERNS)


def broken_levels(counts: DataFrame, years: Span = YEARS) -> DataFrame:
    """Find levels with missing years or years outside the edition's range."""
    return checks.find_coverage_violations(
        counts, ["level"], "year", years.first, years.last
    )


def broken_zones(counts: DataFrame, years: Span = YEARS) -> DataFrame:
    """Find zones whose years differ from the expected range, indicating a coverage change."""
    expected_first_year = first_covered_year(years)
    violations = checks.find_coverage_violations(
        counts, ZONE_KEYS, "year", expected_first_year, years.last
    )
    return violations.withColumn("expected_first_year", expected_first_year)


def find_implausible_gaps(counts: DataFrame) -> DataFrame:
    """Find (year, sex) groups whose regional total exceeds or is far below the national total."""
    is_implausible = gap_out_of_bounds(
        "national_births", "regional_births", MAX_REGIONAL_GAP
    )
    gap_pct_sql = "round(try_divide(100 * (national_births - regional_births), national_births), 1)"
    totals = compare_national_to_regional(counts, COHORT_KEYS).drop("gap_share")
    return totals.filter(is_implausible).withColumn("gap_pct", F.expr(gap_pct_sql))


def incomplete_series(series: DataFrame, years: Span = YEARS) -> DataFrame:
    """Find (name, sex) pairs without exactly one row per year in the national series."""
    return checks.find_incomplete_series(series, SERIES_KEYS, "year", years)


def find_birth_total_mismatches(
    series_summary: DataFrame, staged_summary: DataFrame
) -> DataFrame:
    """Find groups where gap-filling the series changed the birth total or published row count."""
    source = (
        filter_by_level(staged_summary, NATION)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.expr("sum(births) AS source_births"), F.expr("sum(n_rows) AS source_rows")
        )
    )
    measures = {"series_births": "source_births", "series_rows": "source_rows"}
    return reconcile(
        series_summary.select(*COHORT_KEYS, *measures), source, COHORT_KEYS, measures
    )


def find_invalid_shares(series_summary: DataFrame) -> DataFrame:
    """Find (year, sex) groups whose shares fall outside [0, 1] or do not sum to 1."""
    shares = series_summary.select(*COHORT_KEYS, "share_sum", "share_min", "share_max")
    return shares.filter(
        f"abs(share_sum - 1) > {TOLERANCE} OR share_min < 0 OR share_max > 1"
    )


def find_inconsistent_diversity(
    diversity: DataFrame, series_summary: DataFrame
) -> DataFrame:
    """Find missing or duplicate diversity rows, mismatched totals and out-of-range indices."""
    with_row_count = diversity.withColumn(
        "n_rows", F.count("*").over(Window.partitionBy(*COHORT_KEYS))
    )
    return with_row_count.join(
        series_summary.select(*COHORT_KEYS, "series_births"), COHORT_KEYS, "full"
    ).filter(
        f"""
        n_rows IS DISTINCT FROM 1
        OR births IS DISTINCT FROM series_births
        OR top_ten_share NOT BETWEEN 0 AND 1
        OR names_to_half NOT BETWEEN 1 AND n_names
        OR effective_names NOT BETWEEN 1 - {TOLERANCE} AND n_names + {TOLERANCE}
        """
    )
