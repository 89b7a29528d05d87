"""Queries that inspect, ingest and stage source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.groups import union_all
from panelkit.plans.ingest import ingest
from panelkit.plans.quarantine import QUARANTINED_COUNTS, quarantine
from panelkit.plans.staging import publish_staging
from panelkit.queries.inputs import (
    CELL_SQL,
    YEAR_SQL,
    load_raw_counts,
    get_tuned_session,
)
from panelkit.sources.lineage import LINEAGE_COLUMNS, build_file_inventory
from panelkit.sources.schema import describe_columns, read_delivery
from panelkit.sources.tables import COUNT_COLUMNS, table_path
from panelkit.sources.warehouse import RAW, Warehouse

EDITION_TABLES = ("name_counts", "name_counts_prior")
DELIVERED_TABLES = (*EDITION_TABLES, "count_revisions", "birth_totals")


def schema_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's columns and whether it meets the edition schema contract."""
    paths = {name: table_path(data_dir, name) for name in DELIVERED_TABLES}
    tables = {
        name: read_delivery(spark, path, strict=False) for name, path in paths.items()
    }
    return describe_columns(spark, tables, COUNT_COLUMNS)


def fingerprint_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, row count and SHA-256 of every file in both editions."""
    return union_all(
        build_file_inventory(spark, table_path(data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in EDITION_TABLES
    )


def ingest_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current edition into the raw table and return its rows with lineage columns."""
    load_result = ingest(table_path(data_dir, "name_counts"), Warehouse.scratch(spark))
    return load_result.rows.select(*COUNT_COLUMNS, *LINEAGE_COLUMNS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current edition and return its staging view without lineage columns."""
    warehouse = Warehouse.scratch(spark)
    load_result = ingest(table_path(data_dir, "name_counts"), warehouse)
    return publish_staging(warehouse, load_result.table).drop(*LINEAGE_COLUMNS)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current edition's quarantined rows, each with the first rule it violates."""
    spark = get_tuned_session(spark, data_dir, "name_counts")
    warehouse = Warehouse.scratch(spark)
    quarantine(load_raw_counts(spark, data_dir), warehouse)
    return warehouse.table(RAW, QUARANTINED_COUNTS).read()


def quarantine_reason_sql(raw_table: str = "name_counts", last_year: int = 2025) -> str:
    """Build SQL that labels each raw count row with its quarantine ``reason``, if any."""
    return f"""
    WITH judged AS (
        SELECT *, {YEAR_SQL} AS year,
            CASE WHEN (sexe IN ('1', '2')) IS NOT TRUE THEN 'sex'
                 WHEN (prenom <> '' AND NOT starts_with(prenom, '_')) IS NOT TRUE THEN 'name'
                 WHEN (year BETWEEN 1900 AND {last_year}) IS NOT TRUE THEN 'year'
                 WHEN (niveau_geographique IN ('FRANCE', 'REG', 'DEP')) IS NOT TRUE THEN 'level'
                 WHEN (CASE niveau_geographique
                           WHEN 'FRANCE' THEN geographie = 'F'
                           WHEN 'REG' THEN regexp_full_match(geographie, '[0-9][0-9]')
                           ELSE regexp_full_match(geographie, '[0-9][0-9]|2A|2B|97[1-6]')
                       END) IS NOT TRUE THEN 'zone'
                 WHEN (valeur > 0 AND valeur % 5 = 0) IS NOT TRUE THEN 'births'
            END AS fault
        FROM {raw_table}
    ), counted AS (
        SELECT *, count(*) OVER (
            PARTITION BY fault, sexe, prenom, year, niveau_geographique, geographie
        ) AS copies
        FROM judged
    )
    SELECT {CELL_SQL}, valeur, rang, coalesce(fault, if(copies > 1, 'repeat', NULL)) AS reason
    FROM counted
    """


QUARANTINED_ROWS_SQL = f"FROM ({quarantine_reason_sql()}) WHERE reason IS NOT NULL"
