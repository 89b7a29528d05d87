"""Queries that run each streaming job until it has processed all available input."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.edition import LAST_YEAR, edition_years
from panelkit.plans.revisions import resolved
from panelkit.plans.staging import COHORT_KEYS
from panelkit.queries.inputs import CELL_SQL, STAGED_SQL, VALID_COUNTS_SQL
from panelkit.queries.models import gap_sql
from panelkit.queries.revisions import LATEST_VALID_REVISIONS_SQL
from panelkit.sources.scratch import new_scratch_path
from panelkit.sources.store import StoredTable
from panelkit.sources.tables import CELL_COLUMNS, SCHEMAS, table_path
from panelkit.streaming import counts, revisions
from panelkit.streaming.files import read_file_stream


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    start_query: Callable[[DataFrame, StoredTable], StreamingQuery],
) -> StoredTable:
    sink_table = StoredTable(spark, new_scratch_path(spark, "stream"))
    stream_df = read_file_stream(
        spark, table_path(data_dir, source_table), SCHEMAS[source_table]
    )
    start_query(stream_df, sink_table).awaitTermination()
    return sink_table


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edition into a table and return row and birth totals per level, year and sex."""
    staged_df = _run_stream_to_completion(
        spark, data_dir, "name_counts", counts.start_ingest
    ).read()
    return staged_df.groupBy("level", *COHORT_KEYS).agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(births) AS births")
    )


INGESTED_TOTALS_SQL = f"""
SELECT level, year, sex, count(*) AS n_rows, sum(births)::BIGINT AS births
FROM ({STAGED_SQL}) GROUP BY ALL
"""


def stream_regional_gap(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Stream the full edition and return the regional gap and its status per year and sex."""
    start_query = partial(counts.start_regional_gap, years=edition_years(last_year))
    return _run_stream_to_completion(spark, data_dir, "name_counts", start_query).read()


GAP_STATUS_SQL = f"""
SELECT *, CASE WHEN gap_share IS NULL THEN 'incomplete'
               WHEN 100 * regional_births BETWEEN 85 * national_births AND 100 * national_births
               THEN 'pass' ELSE 'warn' END AS status
FROM ({gap_sql(VALID_COUNTS_SQL, "year, sex")})
WHERE coalesce(national_births, regional_births) IS NOT NULL
"""


def stream_yearly_diversity(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Update the diversity table as the edition streams in and return its final state."""
    start_query = partial(counts.start_yearly_diversity, years=edition_years(last_year))
    return _run_stream_to_completion(spark, data_dir, "name_counts", start_query).read()


def stream_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each revised cell, including deleted cells."""
    cells_df = resolved(
        _run_stream_to_completion(
            spark, data_dir, "count_revisions", revisions.start_merge
        )
    )
    return cells_df.select(
        *CELL_COLUMNS, "revision_id", "issued_at", "deleted", "valeur"
    )


LATEST_REVISIONS_SQL = f"""
SELECT {CELL_SQL}, revision_id, issued_at, change_kind = 'delete' AS deleted,
       if(change_kind = 'delete', NULL, valeur) AS valeur
FROM ({LATEST_VALID_REVISIONS_SQL})
"""


def stream_revision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revision feed and count revisions and data quality violations per issue date."""
    return _run_stream_to_completion(
        spark, data_dir, "count_revisions", revisions.start_quality
    ).read()


REVISION_QUALITY_SQL = f"""
SELECT issued_at::DATE AS issue_day, count(*) AS n_revisions,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS n_late,
       count(*) FILTER (coalesce(change_kind, '') NOT IN ('upsert', 'delete')) AS n_bad_kind,
       count(*) FILTER (list_count([{CELL_SQL}]) < 5) AS n_null_cell,
       count(*) FILTER (change_kind = 'upsert' AND (valeur > 0 AND valeur % 5 = 0) IS NOT TRUE)
           AS n_bad_births
FROM (SELECT DISTINCT * FROM count_revisions) GROUP BY issue_day
"""
