"""Input loaders shared by the queries, and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR, NATION, edition_years
from panelkit.plans.staging import (
    filter_by_level,
    filter_zoned_rows,
    published,
    stage_raw_counts,
    filter_valid_rows,
)
from panelkit.sources.sizing import sized_for
from panelkit.sources.tables import read_table, table_path


def get_tuned_session(spark: SparkSession, data_dir: str, *tables: str) -> SparkSession:
    """Return a session tuned to keep task size constant as the given tables grow."""
    return sized_for(spark, *(table_path(data_dir, table) for table in tables))


def load_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current edition's raw counts."""
    return read_table(spark, data_dir, "name_counts")


def load_staged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage the current edition's counts."""
    return stage_raw_counts(load_raw_counts(spark, data_dir))


def load_published_counts(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Load the national rows used to build the series and the export."""
    return published(load_staged_counts(spark, data_dir), edition_years(last_year))


def load_valid_counts(
    spark: SparkSession, data_dir: str, last_year: int, *levels: str
) -> DataFrame:
    """Load the valid rows at the given geographic levels."""
    return filter_valid_rows(
        filter_by_level(load_staged_counts(spark, data_dir), *levels),
        edition_years(last_year),
    )


def load_national_counts(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Load the valid national rows."""
    return load_valid_counts(spark, data_dir, last_year, NATION)


def load_zone_counts(
    spark: SparkSession, data_dir: str, last_year: int, *levels: str
) -> DataFrame:
    """Load the valid rows with a non-null zone at the given levels (all levels by default)."""
    return filter_valid_rows(
        filter_zoned_rows(load_staged_counts(spark, data_dir), *levels),
        edition_years(last_year),
    )


YEAR_SQL = """
    CASE WHEN regexp_full_match(periode, ' *[+-]?[0-9]+ *') THEN TRY_CAST(periode AS INTEGER) END
"""
SEX_SQL = "CASE sexe WHEN '1' THEN 'M' WHEN '2' THEN 'F' END"
CELL_SQL = "sexe, prenom, periode, niveau_geographique, geographie"


def staged_sql(raw_table: str = "name_counts") -> str:
    """Build the SQL that stages a raw counts table."""
    return f"""
    SELECT {SEX_SQL} AS sex, prenom AS name, {YEAR_SQL} AS year, valeur::BIGINT AS births,
           rang AS rank, niveau_geographique AS level, geographie AS zone
    FROM {raw_table}
    """


def published_sql(raw_table: str = "name_counts", last_year: int = 2025) -> str:
    """Build the SQL that selects the published rows from a raw counts table."""
    return f"""
    SELECT * FROM ({staged_sql(raw_table)})
    WHERE level = 'FRANCE' AND name IS NOT NULL AND sex IS NOT NULL AND births IS NOT NULL
      AND year BETWEEN 1900 AND {last_year}
    """


STAGED_SQL = staged_sql()
PUBLISHED_SQL = published_sql()

VALID_COUNTS_SQL = f"""
SELECT *, year // 10 * 10 AS decade FROM ({STAGED_SQL})
WHERE name IS NOT NULL AND sex IS NOT NULL AND births > 0 AND year BETWEEN 1900 AND 2025
"""

# Valid national and per-zone rows, with births summed across duplicate keys.
NATIONAL_SQL = f"""
SELECT name, sex, year, decade, sum(births)::BIGINT AS births
FROM ({VALID_COUNTS_SQL}) WHERE level = 'FRANCE' GROUP BY ALL
"""
ZONED_SQL = f"""
SELECT level, zone, name, sex, year, decade, sum(births)::BIGINT AS births
FROM ({VALID_COUNTS_SQL}) WHERE level IS NOT NULL AND zone IS NOT NULL GROUP BY ALL
"""
