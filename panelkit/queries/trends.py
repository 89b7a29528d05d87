"""Queries on national popularity trends for individual names."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR, edition_years
from panelkit.plans import trends
from panelkit.queries.inputs import (
    NATIONAL_SQL,
    PUBLISHED_SQL,
    load_national_counts,
    load_published_counts,
    load_staged_counts,
)
from panelkit.queries.models import NATIONAL_SERIES_SQL

# Zero-filled yearly series per name, with current, previous-year and cumulative prior births.
_TIMELINES = f"""
WITH facts AS ({NATIONAL_SQL}),
slots AS (
    SELECT name, sex, unnest(generate_series(1900, 2025))::INTEGER AS year
    FROM facts GROUP BY name, sex
)
SELECT name, sex, year, coalesce(facts.births, 0) AS births,
       coalesce(lag(facts.births) OVER timeline, 0) AS previous_births,
       sum(coalesce(facts.births, 0)) OVER timeline - coalesce(facts.births, 0) AS earlier_births
FROM slots LEFT JOIN facts USING (name, sex, year)
WINDOW timeline AS (PARTITION BY name, sex ORDER BY year)
"""


def name_peak_years(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find each name's peak year by birth count and by share of births."""
    return trends.find_peak_years(load_national_counts(spark, data_dir, last_year))


PEAK_YEARS_SQL = f"""
SELECT name, sex, sum(births)::BIGINT AS total_births,
       first(year ORDER BY births DESC, year) AS peak_year, max(births) AS peak_births,
       first(year ORDER BY share DESC, year) AS peak_share_year, max(share) AS peak_share
FROM (SELECT *, births / sum(births) OVER (PARTITION BY year, sex) AS share FROM ({NATIONAL_SQL}))
GROUP BY name, sex
"""


def name_movers(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find the top ten names by increase and by decrease in births, per year and sex."""
    return trends.find_top_movers(
        load_national_counts(spark, data_dir, last_year), edition_years(last_year)
    )


MOVERS_SQL = f"""
SELECT year, sex, if(delta > 0, 'up', 'down') AS direction,
       (row_number() OVER (
           PARTITION BY year, sex, sign(delta) ORDER BY abs(delta) DESC, name
       ))::INTEGER AS place,
       name, births, previous_births, delta
FROM (SELECT *, births - previous_births AS delta FROM ({_TIMELINES}))
WHERE year > 1900 AND delta <> 0
QUALIFY place <= 10
"""


def name_turnover(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Break down each year's change in name count into new, returning and departed names."""
    national_df = load_national_counts(spark, data_dir, last_year)
    return trends.compute_name_turnover(national_df, edition_years(last_year))


TURNOVER_SQL = f"""
SELECT year, sex, count(*) FILTER (births > 0) AS n_names,
       count(*) FILTER (births > 0 AND earlier_births = 0) AS n_new,
       count(*) FILTER (births > 0 AND previous_births = 0 AND earlier_births > 0) AS n_returning,
       count(*) FILTER (births = 0 AND previous_births > 0) AS n_departed
FROM ({_TIMELINES}) GROUP BY year, sex
"""


def unisex_names(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the female/male split of births per decade for names given to both sexes."""
    return trends.find_unisex_names(load_national_counts(spark, data_dir, last_year))


UNISEX_NAMES_SQL = f"""
SELECT name, decade, (sum(births) FILTER (sex = 'F'))::BIGINT AS female_births,
       (sum(births) FILTER (sex = 'M'))::BIGINT AS male_births,
       female_births / sum(births) AS female_share
FROM ({NATIONAL_SQL}) GROUP BY name, decade HAVING count(DISTINCT sex) = 2
"""


def series_presence(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Report the published coverage and missing years of each name's national series."""
    published_df = load_published_counts(spark, data_dir, last_year)
    return trends.compute_series_coverage(published_df, edition_years(last_year))


SERIES_PRESENCE_SQL = f"""
SELECT name, sex, count(*) AS n_published, (126 - count(*)) / 126 AS filled_share,
       min(year) AS first_year, max(year) AS last_year,
       coalesce(
           string_agg(array_to_string(range(year + 1, later), ','), ',' ORDER BY year)
               FILTER (later > year + 1),
           ''
       ) AS missing_years,
       coalesce(max(later - year - 1), 0) AS longest_gap
FROM (
    SELECT name, sex, year, lead(year) OVER (PARTITION BY name, sex ORDER BY year) AS later
    FROM ({PUBLISHED_SQL}) GROUP BY name, sex, year
)
GROUP BY name, sex
"""


def series_filled_share(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the share of zero-filled years in national series, per sex and overall (``all``)."""
    return trends.compute_zero_filled_shares(
        load_staged_counts(spark, data_dir), edition_years(last_year)
    )


FILLED_SHARES_SQL = f"""
SELECT if(grouping(own_sex) = 1, 'all', own_sex) AS sex, count(*) // 126 AS n_series,
       count(*) FILTER (published) AS n_published, count(*) FILTER (NOT published) AS n_filled,
       n_filled / count(*) AS filled_share
FROM (
    SELECT sex AS own_sex, bool_or(published) AS published
    FROM ({NATIONAL_SERIES_SQL}) GROUP BY name, sex, year
)
GROUP BY ROLLUP (own_sex) HAVING count(*) > 0
"""


def similar_name_curves(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find each name's five nearest neighbors of the same sex by national curve shape."""
    national_df = load_national_counts(spark, data_dir, last_year)
    return trends.find_similar_curves(national_df, edition_years(last_year))


def cluster_name_trajectories(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Cluster names into eight generations by their distribution of births across decades."""
    return trends.cluster_generations(
        load_national_counts(spark, data_dir, last_year), edition_years(last_year)
    )


def forecast_name_births(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Backtest one-year-ahead forecasts against actual births for the last five years."""
    national_df = load_national_counts(spark, data_dir, last_year)
    return trends.backtest_forecasts(national_df, edition_years(last_year))
