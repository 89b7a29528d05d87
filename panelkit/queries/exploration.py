"""Exploratory queries and data profiling for the current edition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.edition import LAST_YEAR, edition_years
from panelkit.operators.profile import approximate_profile, exact_profile
from panelkit.plans import exploration, lookups
from panelkit.plans.staging import (
    filter_by_years,
    filter_zoned_rows,
    stage_raw_counts,
    filter_valid_rows,
)
from panelkit.queries.inputs import (
    CELL_SQL,
    VALID_COUNTS_SQL,
    YEAR_SQL,
    load_raw_counts,
    load_staged_counts,
    staged_sql,
)
from panelkit.sources.schema import read_delivery
from panelkit.sources.tables import read_table, table_path
from panelkit.sources.warehouse import MARTS, Warehouse

log = logging.getLogger(__name__)


def _read_counts_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery(spark, table_path(data_dir, "name_counts"))


def explore_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source volumes and anomalies, and log the schema and ten sample rows."""
    overview = exploration.explore(_read_counts_delivery(spark, data_dir))
    log.info("Columns: %s", ", ".join(" ".join(column) for column in overview.columns))
    for row in overview.sample:
        log.info("Sample: %s", row)
    return overview.findings


FINDINGS_SQL = f"""
WITH buckets AS (FROM name_counts WHERE prenom[1] = '_')
SELECT 'rows_by_level' AS finding, niveau_geographique AS item, count(*) AS amount
FROM name_counts GROUP BY 2
UNION ALL SELECT 'bucket_rows', prenom, count(*) FROM buckets GROUP BY 2
UNION ALL SELECT 'bucket_births', prenom, sum(valeur)::BIGINT FROM buckets GROUP BY 2
UNION ALL SELECT 'unreadable_year', periode, count(*)
          FROM name_counts WHERE {YEAR_SQL} IS NULL GROUP BY 2
UNION ALL SELECT 'repeated_keys', NULL, count(*)
          FROM (SELECT count(*) AS n FROM name_counts GROUP BY {CELL_SQL}) WHERE n > 1
UNION ALL SELECT 'off_grid_rows', NULL, count(*)
          FROM name_counts WHERE NOT (valeur > 0 AND valeur % 5 = 0)
UNION ALL SELECT 'distinct_periods', NULL, count(DISTINCT periode) FROM name_counts
UNION ALL SELECT 'national_births_2020', NULL, sum(valeur)::BIGINT
          FROM name_counts WHERE niveau_geographique = 'FRANCE' AND periode = '2020'
"""


def name_history(
    spark: SparkSession, data_dir: str, name: str = "N'ORWELIS"
) -> DataFrame:
    """Return the raw national rows for the given name."""
    return exploration.name_history(load_raw_counts(spark, data_dir), name)


NAME_HISTORY_SQL = """
SELECT periode, sexe, valeur FROM name_counts
WHERE niveau_geographique = 'FRANCE' AND prenom = 'N''ORWELIS'
"""


def year_leaders(
    spark: SparkSession, data_dir: str, years: tuple[str, ...] = ("1950", "2020")
) -> DataFrame:
    """Return the names that the publisher ranks first nationally in the given years."""
    return exploration.year_leaders(load_raw_counts(spark, data_dir), years)


YEAR_LEADERS_SQL = """
SELECT periode, sexe, prenom, valeur FROM name_counts
WHERE niveau_geographique = 'FRANCE' AND rang = 1 AND periode IN ('1950', '2020')
"""


def answer_lookups(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Look up each key from the revisions feed in the current edition."""
    requests = stage_raw_counts(read_table(spark, data_dir, "count_revisions"))
    zones = read_table(spark, data_dir, "geo_zones")
    return lookups.resolve_lookups(
        requests, load_staged_counts(spark, data_dir), zones, edition_years(last_year)
    )


_KEYS_NOT_NULL = "name || sex || year || level || zone IS NOT NULL"

LOOKUP_ANSWERS_SQL = f"""
WITH counts AS (FROM ({staged_sql()}) WHERE {_KEYS_NOT_NULL} AND births > 0),
asked AS (
    SELECT DISTINCT name, sex, year, level, zone, EXISTS (
        FROM geo_zones WHERE niveau_geographique = level AND geographie = zone
        AND year BETWEEN premiere_annee AND 2025
    ) AS covered
    FROM ({staged_sql("count_revisions")}) WHERE {_KEYS_NOT_NULL}
)
SELECT name, sex, year, level, zone,
       CASE WHEN NOT covered THEN 'not_covered' WHEN own > 0 THEN 'published'
            WHEN name IN (SELECT name FROM counts) THEN 'absent' ELSE 'unknown_name' END AS status,
       if(covered, coalesce(own, 0), NULL)::BIGINT AS births, births / total AS share,
       if(covered, first_name, NULL) AS leader
FROM asked
NATURAL LEFT JOIN (SELECT name, sex, year, level, zone, sum(births) AS own FROM counts GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT sex, year, level, zone, sum(births) AS total, min(name) FILTER (rank = 1) AS first_name
    FROM counts GROUP BY ALL
)
"""


def profile_columns_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column using exact statistics."""
    return exact_profile(_read_counts_delivery(spark, data_dir))


def _column_profile_sql(column: str, data_type: str) -> str:
    numeric_expr = column if data_type == "int" else "NULL::INTEGER"
    return f"""
    SELECT '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
           avg(({column} IS NULL)::INTEGER) AS null_share, count(DISTINCT {column}) AS n_distinct,
           min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
           avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev,
           quantile_disc({numeric_expr}, 0.25) AS q25, quantile_disc({numeric_expr}, 0.5) AS q50,
           quantile_disc({numeric_expr}, 0.75) AS q75
    FROM name_counts
    """


EXACT_PROFILE_SQL = " UNION ALL ".join(
    [_column_profile_sql(column, "string") for column in CELL_SQL.split(", ")]
    + [_column_profile_sql(column, "int") for column in ("valeur", "rang")]
)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column using approximate distinct counts and quartiles."""
    return approximate_profile(_read_counts_delivery(spark, data_dir))


def approx_distinct_names(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Estimate each zone's per-decade and cumulative distinct name counts from stored sketches."""
    zone_counts = filter_zoned_rows(load_staged_counts(spark, data_dir))
    counts = filter_by_years(
        zone_counts.filter("name IS NOT NULL"), edition_years(last_year)
    )
    sketches = exploration.name_sketches(counts)
    stored_sketches = Warehouse.scratch(spark).replace(MARTS, "name_sketches", sketches)
    return exploration.distinct_names_by_decade(stored_sketches)


def approx_count_quantiles(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Estimate birth count quantiles and count rows at the minimum of 5, per level and decade."""
    staged = load_staged_counts(spark, data_dir)
    counts = filter_valid_rows(
        staged.filter("level IS NOT NULL"), edition_years(last_year)
    )
    return exploration.cell_size_quantiles(
        counts.withColumn("births", F.expr("int(births)"))
    )


COUNT_QUANTILES_SQL = f"""
SELECT level, decade, count(*) AS n_rows, count(*) FILTER (births = 5) AS n_at_minimum,
       list_sort(list(births))[(50 * count(*) + 99) // 100]::INTEGER AS p50,
       list_sort(list(births))[(90 * count(*) + 99) // 100]::INTEGER AS p90,
       list_sort(list(births))[(99 * count(*) + 99) // 100]::INTEGER AS p99
FROM ({VALID_COUNTS_SQL}) WHERE level IS NOT NULL GROUP BY level, decade
"""
