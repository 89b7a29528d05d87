"""Queries that diff editions and apply the revisions issued between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.edition import LAST_YEAR, edition_years
from panelkit.operators.changes import diff_totals
from panelkit.plans import marts, revisions
from panelkit.plans.staging import COHORT_KEYS
from panelkit.queries.inputs import (
    CELL_SQL,
    load_published_counts,
    published_sql,
    load_raw_counts,
    get_tuned_session,
    staged_sql,
)
from panelkit.queries.models import diversity_sql
from panelkit.sources.tables import CELL_COLUMNS, read_table
from panelkit.sources.warehouse import MARTS, RAW, Warehouse


def _valid_revisions_sql(revisions_table: str) -> str:
    return f"""
    SELECT DISTINCT * FROM {revisions_table}
    WHERE change_kind IN ('upsert', 'delete') AND list_count([{CELL_SQL}]) = 5
    """


def _latest_valid_revisions_sql(revisions_table: str) -> str:
    return f"""
    FROM ({_valid_revisions_sql(revisions_table)}) QUALIFY row_number() OVER (
        PARTITION BY {CELL_SQL} ORDER BY issued_at DESC, revision_id DESC
    ) = 1
    """


_VALID_REVISIONS = _valid_revisions_sql("count_revisions")
LATEST_VALID_REVISIONS_SQL = _latest_valid_revisions_sql("count_revisions")


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_revisions")


def edition_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells added, removed or changed in the current edition."""
    spark = get_tuned_session(spark, data_dir, "name_counts_prior", "name_counts")
    prior_df = read_table(spark, data_dir, "name_counts_prior")
    changes_df = diff_totals(
        prior_df,
        load_raw_counts(spark, data_dir),
        CELL_COLUMNS,
        "valeur",
        deal_by=["prenom", "periode"],
    )
    return changes_df.withColumnsRenamed(
        {"prior_total": "prior_births", "current_total": "current_births"}
    )


EDITION_DIFF_SQL = f"""
WITH old AS (
    SELECT [{CELL_SQL}] AS cell, count(*) AS n, sum(valeur)::BIGINT AS births
    FROM name_counts_prior GROUP BY cell
), new AS (
    SELECT [{CELL_SQL}] AS cell, count(*) AS n, sum(valeur)::BIGINT AS births
    FROM name_counts GROUP BY cell
)
SELECT cell[1] AS sexe, cell[2] AS prenom, cell[3] AS periode, cell[4] AS niveau_geographique,
       cell[5] AS geographie,
       if(old.n IS NULL, 'added', if(new.n IS NULL, 'removed', 'changed')) AS change_type,
       coalesce(old.n, 0) AS prior_rows, coalesce(new.n, 0) AS current_rows,
       old.births AS prior_births, new.births AS current_births
FROM old FULL JOIN new USING (cell)
WHERE old.n IS DISTINCT FROM new.n OR old.births IS DISTINCT FROM new.births
"""


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revision feed into the stored counts and return the result."""
    spark = get_tuned_session(spark, data_dir, "name_counts", "count_revisions")
    raw_df = load_raw_counts(spark, data_dir)
    revisions_df = _read_revisions(spark, data_dir)
    return revisions.revise(Warehouse.scratch(spark), raw_df, revisions_df)


def merged_sql(raw_table: str, revisions_table: str) -> str:
    """Build SQL that applies each cell's latest valid revision to the raw counts."""
    return f"""
    WITH winners AS ({_latest_valid_revisions_sql(revisions_table)})
    SELECT {CELL_SQL}, valeur, rang, NULL::BIGINT AS revision_id
    FROM {raw_table} ANTI JOIN winners USING ({CELL_SQL})
    UNION ALL
    SELECT {CELL_SQL}, valeur, rang, revision_id FROM winners WHERE change_kind = 'upsert'
    """


MERGED_COUNTS_SQL = merged_sql("name_counts", "count_revisions")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every revised value with its validity interval and return the stored table."""
    history_df = revisions.revision_history(_read_revisions(spark, data_dir))
    return Warehouse.scratch(spark).replace(MARTS, "revision_history", history_df)


REVISION_HISTORY_SQL = f"""
SELECT revision_id, {CELL_SQL}, valeur, issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY {CELL_SQL} ORDER BY issued_at, revision_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM ({_VALID_REVISIONS})
QUALIFY change_kind = 'upsert'
"""


def refresh_diversity_incremental(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Refresh the stored diversity table, recomputing only the groups affected by revisions."""
    revisions_df = _read_revisions(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    diversity_table = warehouse.table(MARTS, marts.YEARLY_DIVERSITY)
    diversity_table.replace(
        marts.yearly_diversity(load_published_counts(spark, data_dir, last_year))
    )
    revised_table = warehouse.table(RAW, revisions.REVISED_COUNTS)
    revisions.store_counts(revised_table, load_raw_counts(spark, data_dir))
    revisions.merge_revisions(revised_table, revisions_df)
    affected_df = revisions.refresh_diversity(
        diversity_table, revised_table, revisions_df, edition_years(last_year)
    )
    flagged_df = diversity_table.read().join(
        affected_df.withColumn("touched", F.lit(True)), COHORT_KEYS, "left"
    )
    return flagged_df.fillna({"touched": False})


REFRESHED_DIVERSITY_SQL = f"""
SELECT *, EXISTS (
    FROM ({staged_sql(f"({_VALID_REVISIONS})")}) AS revised
    WHERE level = 'FRANCE' AND revised.year = fresh.year AND revised.sex = fresh.sex
) AS touched
FROM ({diversity_sql(published_sql(f"({MERGED_COUNTS_SQL})"))}) AS fresh
"""
