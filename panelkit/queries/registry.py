"""Queries that compare the names file with official birth registry totals."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import (
    DEPARTMENT,
    LAST_YEAR,
    LEVELS,
    NATION,
    REGION,
    edition_years,
)
from panelkit.plans import balancing, breaks, registry
from panelkit.plans.staging import filter_by_level, stage_raw_counts, filter_valid_rows
from panelkit.queries.inputs import (
    NATIONAL_SQL,
    ZONED_SQL,
    load_national_counts,
    get_tuned_session,
    load_valid_counts,
)
from panelkit.sources.tables import read_table

_COMMUNES = """
SELECT departement AS zone, annee AS year, garcons, filles,
       coalesce(garcons, 0)::BIGINT + coalesce(filles, 0) AS children
FROM (SELECT DISTINCT * FROM birth_totals) WHERE annee BETWEEN 1900 AND 2025
"""


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "birth_totals")


def official_coverage(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count the registered births missing from the names file for each year."""
    national_df = load_national_counts(spark, data_dir, last_year)
    return registry.coverage(
        national_df, _read_registry(spark, data_dir), edition_years(last_year)
    )


COVERAGE_SQL = f"""
SELECT *, official_births - file_births AS missing_births,
       missing_births / nullif(official_births, 0) AS missing_share
FROM (SELECT year, sum(births)::BIGINT AS file_births FROM ({NATIONAL_SQL}) GROUP BY year)
FULL JOIN (SELECT year, sum(children)::BIGINT AS official_births FROM ({_COMMUNES}) GROUP BY year)
USING (year)
"""


def shares_of_official_births(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute each name's share of all registered births and of births in the names file."""
    national_df = load_national_counts(spark, data_dir, last_year)
    return registry.compute_official_shares(
        national_df, _read_registry(spark, data_dir), edition_years(last_year)
    )


OFFICIAL_SHARES_SQL = f"""
SELECT name, sex, year, births, births / sum(births) OVER (PARTITION BY year, sex) AS file_share,
       if(sex = 'M', boys, girls)::BIGINT AS official_births,
       if(official_births > 0, births / official_births, NULL) AS official_share
FROM ({NATIONAL_SQL}) LEFT JOIN (
    SELECT year, sum(garcons) AS boys, sum(filles) AS girls FROM ({_COMMUNES}) GROUP BY year
) USING (year)
"""


def missing_share_trend(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Fit a linear trend per department to the share of births missing from the names file."""
    counts_df = load_valid_counts(spark, data_dir, last_year, DEPARTMENT)
    years = edition_years(last_year)
    return registry.fit_missing_share_trend(
        counts_df, _read_registry(spark, data_dir), years
    )


MISSING_SHARE_TREND_SQL = f"""
WITH yearly AS (
    SELECT zone, year, 1 - coalesce(in_file, 0) / official AS missing
    FROM (SELECT zone, year, sum(children) AS official FROM ({_COMMUNES}) GROUP BY ALL)
    LEFT JOIN (
        SELECT zone, year, sum(births) AS in_file FROM ({ZONED_SQL}) WHERE level = 'DEP'
        GROUP BY ALL
    ) USING (zone, year)
    WHERE zone IS NOT NULL AND official > 0
)
SELECT zone, count(*) AS n_years, avg(missing) AS mean_missing_share,
       regr_slope(missing, year) AS slope, regr_intercept(missing, year - 2025) AS fitted_2025
FROM yearly GROUP BY zone HAVING n_years > 1
"""


def estimate_true_diversity(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Estimate total and effective name counts per year and sex, including unpublished names."""
    national_df = load_national_counts(spark, data_dir, last_year)
    return registry.estimate_diversity(
        national_df, _read_registry(spark, data_dir), edition_years(last_year)
    )


def detect_series_breaks(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Detect the years in which a zone's boundaries or data completeness change."""
    spark = get_tuned_session(spark, data_dir, "name_counts", "birth_totals")
    counts_df = load_valid_counts(spark, data_dir, last_year, *LEVELS)
    return breaks.series_breaks(
        counts_df, _read_registry(spark, data_dir), edition_years(last_year)
    )


def detect_archive_breaks(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Detect the years in which a zone's boundaries or data completeness change in the archive."""
    spark = get_tuned_session(spark, data_dir, "archive_counts", "archive_totals")
    years = edition_years(last_year)
    counts_df = filter_valid_rows(
        filter_by_level(
            stage_raw_counts(read_table(spark, data_dir, "archive_counts")), *LEVELS
        ),
        years,
    )
    return breaks.series_breaks(
        counts_df, read_table(spark, data_dir, "archive_totals"), years
    )


def score_diversity_estimate(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Evaluate the estimate of unpublished names against records that name every birth."""
    records_df = read_table(spark, data_dir, "birth_records")
    return registry.evaluate_diversity_estimate(records_df, edition_years(last_year))


def balance_regional_counts(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Allocate each name's national births across regions, including suppressed cells."""
    return balancing.balance_regions(
        load_valid_counts(spark, data_dir, last_year, NATION, REGION),
        _read_registry(spark, data_dir),
        read_table(spark, data_dir, "geo_zones"),
        edition_years(last_year),
    )
