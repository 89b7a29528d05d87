"""Queries that build each analytical table, write it to the marts layer and read it back."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR, REGION, edition_years
from panelkit.plans import marts
from panelkit.queries.inputs import (
    PUBLISHED_SQL,
    STAGED_SQL,
    ZONED_SQL,
    load_published_counts,
    load_staged_counts,
    load_zone_counts,
)
from panelkit.sources.warehouse import MARTS, Warehouse


def national_series(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build each name's zero-filled national series, with a published flag and share of births."""
    national_df = marts.materialize_national_counts(load_staged_counts(spark, data_dir))
    series_df = marts.national_series(national_df, edition_years(last_year))
    return Warehouse.scratch(spark).replace(MARTS, marts.NATIONAL_SERIES, series_df)


def series_sql(staged_query: str, last_year: int) -> str:
    """Build SQL that computes the national series from staged counts."""
    return f"""
    WITH facts AS (SELECT * FROM ({staged_query}) WHERE level = 'FRANCE'),
    slots AS (
        SELECT name, sex, unnest(generate_series(1900, {last_year}))::INTEGER AS year
        FROM facts GROUP BY name, sex
    )
    SELECT name, sex, year, coalesce(facts.births, 0) AS births, rank,
           facts.births IS NOT NULL AS published,
           coalesce(facts.births, 0)
               / nullif(sum(facts.births) OVER (PARTITION BY year, sex), 0) AS share
    FROM slots LEFT JOIN facts USING (name, sex, year)
    """


NATIONAL_SERIES_SQL = series_sql(STAGED_SQL, 2025)


def yearly_diversity(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute name diversity metrics per year and sex.

    The metrics are the number of names, the top-ten share, the number of names covering half of
    births, and the effective number of names.
    """
    diversity_df = marts.yearly_diversity(
        load_published_counts(spark, data_dir, last_year)
    )
    return Warehouse.scratch(spark).replace(MARTS, marts.YEARLY_DIVERSITY, diversity_df)


def diversity_sql(source_query: str, group_keys: str = "year, sex") -> str:
    """Build SQL that computes each group's diversity metrics by ranking all of its rows."""
    return f"""
    SELECT {group_keys}, count(*) AS n_names, total::BIGINT AS births,
           sum(n) FILTER (place <= 10) / nullif(total, 0) AS top_ten_share,
           min(place) FILTER (
               (total > 0 AND 2 * running >= total) OR (total < 0 AND 2 * running <= total)
           ) AS names_to_half,
           nullif(total * total, 0) / sum(n::HUGEINT * n) AS effective_names
    FROM (
        SELECT {group_keys}, births AS n, sum(births) OVER (PARTITION BY {group_keys}) AS total,
               count(*) OVER largest_first AS place, sum(births) OVER largest_first AS running
        FROM ({source_query})
        WINDOW largest_first AS (PARTITION BY {group_keys} ORDER BY births DESC ROWS UNBOUNDED PRECEDING)
    )
    GROUP BY {group_keys}, total
    """


YEARLY_DIVERSITY_SQL = diversity_sql(PUBLISHED_SQL)


def regional_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national births with the sum of regional births for each year."""
    gap_df = marts.regional_gap(load_staged_counts(spark, data_dir))
    return Warehouse.scratch(spark).replace(MARTS, marts.REGIONAL_GAP, gap_df)


def gap_sql(source_query: str, group_keys: str) -> str:
    """Build SQL that computes national births, regional births and their relative gap per group."""
    return f"""
    SELECT *, (national_births - regional_births) / nullif(national_births, 0) AS gap_share
    FROM (
        SELECT {group_keys},
               sum(CASE level WHEN 'FRANCE' THEN births END)::BIGINT AS national_births,
               sum(CASE level WHEN 'REG' THEN births END)::BIGINT AS regional_births
        FROM ({source_query}) GROUP BY {group_keys}
    )
    """


REGIONAL_GAP_SQL = gap_sql(STAGED_SQL, "year")


def regional_series(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build zero-filled series per region and name, from each region's first covered year."""
    counts_df = load_zone_counts(spark, data_dir, last_year, REGION)
    series_df = marts.build_zone_series(counts_df, edition_years(last_year)).drop(
        "level"
    )
    return Warehouse.scratch(spark).replace(MARTS, marts.REGIONAL_SERIES, series_df)


REGIONAL_SERIES_SQL = f"""
WITH facts AS (
    SELECT *, if(zone = '06', 2012, 1900) AS since FROM ({ZONED_SQL})
    WHERE level = 'REG' AND year >= since
), slots AS (
    SELECT zone, name, sex, unnest(generate_series(since, 2025))::INTEGER AS year
    FROM facts GROUP BY zone, name, sex, since
)
SELECT zone, name, sex, year, coalesce(facts.births, 0) AS births,
       facts.births IS NOT NULL AS published,
       coalesce(facts.births, 0) / sum(facts.births) OVER (PARTITION BY zone, year, sex) AS share
FROM slots LEFT JOIN facts USING (zone, name, sex, year)
"""
