"""Transformations that build the analytical marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.edition import LATE_START_YEARS, NATION, REGION, YEARS
from panelkit.functions.numbers import relative_gap
from panelkit.functions.periods import Span
from panelkit.operators.concentration import compute_concentration, histogram
from panelkit.operators.groups import total_by, with_share
from panelkit.operators.hierarchy import aggregate_per_level
from panelkit.operators.series import fill_gaps
from panelkit.plans.staging import (
    COHORT_KEYS,
    SERIES_KEYS,
    ZONE_KEYS,
    filter_by_level,
    add_year_pushdown_barrier,
    published,
)
from panelkit.sources.scratch import eager_checkpoint, materialize_to_parquet

NATIONAL_SERIES = "national_series"
YEARLY_DIVERSITY = "yearly_diversity"
REGIONAL_GAP = "regional_gap"
REGIONAL_SERIES = "regional_series"

DIVERSITY_COLUMNS = {
    "year": "int",
    "sex": "string",
    "n_names": "bigint",
    "births": "bigint",
    "top_ten_share": "double",
    "names_to_half": "bigint",
    "effective_names": "double",
}
GAP_COLUMNS = {
    "year": "int",
    "national_births": "bigint",
    "regional_births": "bigint",
    "gap_share": "double",
}


def materialize_national_counts(staged_df: DataFrame) -> DataFrame:
    """Checkpoint the national rows (a tenth of the data), which the series scans three times."""
    return eager_checkpoint(
        filter_by_level(staged_df, NATION).select(
            *SERIES_KEYS, "year", "births", "rank", "level"
        )
    )


def national_series(staged_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Build a zero-filled national series per name and sex, with yearly birth shares.

    Years missing from the source file get 0 births and ``published`` set to false: there were
    either no births or too few to publish. Shares are relative to births in the file, not all births.
    """
    national_df = filter_by_level(staged_df, NATION).select(
        "name", "sex", "year", "births", "rank"
    )
    series_df = fill_gaps(
        add_year_pushdown_barrier(national_df),
        SERIES_KEYS,
        "year",
        "births",
        years,
        observed="published",
    )
    # Small enough to broadcast: two rows per year, aggregated before zero-filling.
    totals_df = F.broadcast(
        total_by(published(staged_df, years), COHORT_KEYS, "births")
    )
    return with_share(series_df, totals_df, COHORT_KEYS, "births")


def compute_diversity_indices(
    histogram_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute diversity indices for each group in a histogram of births."""
    return compute_concentration(histogram_df, keys, k=10).withColumnsRenamed(
        {
            "n_rows": "n_names",
            "total": "births",
            "top_share": "top_ten_share",
            "n_to_cover": "names_to_half",
            "effective_number": "effective_names",
        }
    )


def yearly_diversity(published_df: DataFrame) -> DataFrame:
    """Compute name diversity per year and sex, counting each published row as one name."""
    return compute_diversity_indices(
        histogram(published_df, COHORT_KEYS, "births"), COHORT_KEYS
    )


def compare_national_to_regional(
    counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return national and regional birth totals per group, with their relative gap."""
    levels = {"national_births": NATION, "regional_births": REGION}
    totals_df = counts_df.groupBy(*keys).agg(
        *aggregate_per_level("sum(births)", "level", levels)
    )
    return totals_df.withColumn("gap_share", relative_gap(*levels))


def regional_gap(staged_df: DataFrame) -> DataFrame:
    """Compare each year's national total with the sum of its regions, across both sexes.

    Regional totals are lower because a name can meet the publication threshold nationally while
    falling below it in every region.
    """
    return compare_national_to_regional(staged_df, ["year"])


def first_covered_year(years: Span) -> Column:
    """Return the first year the source file covers for a row's ``level`` and ``zone``."""
    late_start_exprs = (
        F.when((F.col("level") == level) & (F.col("zone") == zone), start_year)
        for (level, zone), start_year in LATE_START_YEARS.items()
    )
    return F.coalesce(*late_start_exprs, F.lit(years.first))


def build_zone_series(counts_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Build zero-filled series of valid counts per zone, name and sex, with within-zone shares.

    Years before a zone's coverage starts are omitted because their counts are unknown, not zero.
    """
    is_covered = F.col("year") >= first_covered_year(years)
    covered_df = counts_df.filter(is_covered)
    series_keys = [*ZONE_KEYS, *SERIES_KEYS]
    cohort_keys = [*ZONE_KEYS, *COHORT_KEYS]
    yearly_df = total_by(covered_df, [*series_keys, "year"], "births")
    series_df = fill_gaps(
        yearly_df, series_keys, "year", "births", years, observed="published"
    ).filter(is_covered)
    return with_share(
        series_df,
        materialize_to_parquet(total_by(covered_df, cohort_keys, "births")),
        cohort_keys,
        "births",
    )
