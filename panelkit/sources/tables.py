"""The input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.folders import RECURSIVE_READ_OPTIONS, with_partition_columns

# The key columns of a published count, followed by the full column list of a delivery.
CELL_COLUMNS = ("sexe", "prenom", "periode", "niveau_geographique", "geographie")
COUNT_COLUMNS = (*CELL_COLUMNS, "valeur", "rang")

COUNTS_SCHEMA = (
    "sexe string, prenom string, periode string, niveau_geographique string, geographie string,"
    " valeur int, rang int"
)
REVISIONS_SCHEMA = (
    "revision_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, change_kind string,"
    f" {COUNTS_SCHEMA}, motif string"
)
REGISTRY_SCHEMA = (
    "commune_id bigint, departement string, annee int, garcons int, filles int"
)
RUN_LOGS_SCHEMA = "log_id bigint, collected_at timestamp_ntz, log_json string"

SCHEMAS = {
    "name_counts": COUNTS_SCHEMA,
    "name_counts_prior": COUNTS_SCHEMA,
    "count_revisions": REVISIONS_SCHEMA,
    "run_logs": RUN_LOGS_SCHEMA,
    "birth_totals": REGISTRY_SCHEMA,
    "archive_counts": COUNTS_SCHEMA,
    "archive_totals": REGISTRY_SCHEMA,
    "birth_records": "birth_id bigint, sexe string, prenom string, annee int",
    "geo_zones": (
        "niveau_geographique string, geographie string, parent_code string, libelle string,"
        " premiere_annee int"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with an explicit schema to avoid a schema inference job."""
    df = spark.read.schema(schema).parquet(path, **RECURSIVE_READ_OPTIONS)
    return with_partition_columns(df, path).select(df.columns)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_with_schema(spark, table_path(data_dir, table), SCHEMAS[table])
