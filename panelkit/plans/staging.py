"""Staging of raw counts for all downstream models, and filters shared by the analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.edition import NATION, SEX_CODES, YEARS
from panelkit.functions.periods import Span
from panelkit.functions.text import integer_sql, recode_sql
from panelkit.sources.lineage import LINEAGE_COLUMNS
from panelkit.sources.warehouse import STAGING, Warehouse

STAGED_COUNTS = "stage_counts"

ZONE_KEYS = ["level", "zone"]
COHORT_KEYS = ["year", "sex"]
SERIES_KEYS = ["name", "sex"]
CELL_KEYS = ["name", "sex", "year", "level", "zone"]

# Maps each staged column to a SQL expression over the raw columns.
STAGED_COLUMNS = {
    "sex": recode_sql("sexe", SEX_CODES),
    "name": "prenom",
    "year": integer_sql("periode"),
    "births": "CAST(valeur AS BIGINT)",
    "rank": "rang",
    "level": "niveau_geographique",
    "zone": "geographie",
}


def _build_select_exprs(
    raw_df: DataFrame, passthrough_cols: Sequence[str]
) -> list[str]:
    raw_cols = {name.lower() for name in raw_df.columns}
    extra_cols = [name for name in passthrough_cols if name in raw_cols]
    return [*(f"{sql} AS {name}" for name, sql in STAGED_COLUMNS.items()), *extra_cols]


def stage_raw_counts(
    raw_df: DataFrame, passthrough_cols: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Rename, recode and cast the raw columns, then append any ``passthrough_cols`` present.

    No rows are dropped. An unparseable sex or year becomes null so the quality checks can flag it.
    """
    return raw_df.selectExpr(*_build_select_exprs(raw_df, passthrough_cols))


def publish_staging(warehouse: Warehouse, raw_table: str) -> DataFrame:
    """Publish a staging view applying the :func:`stage_raw_counts` projection to a catalog table."""
    columns = ", ".join(
        _build_select_exprs(warehouse.spark.table(raw_table), LINEAGE_COLUMNS)
    )
    return warehouse.publish_view(
        STAGING, STAGED_COUNTS, f"SELECT {columns} FROM {raw_table}"
    )


def compute_year_range_stats(
    counts_df: DataFrame, weight: str = "1"
) -> dict[str, int | None]:
    """Return the ``first`` and ``last`` year, and the row count ``n_rows`` weighted by ``weight``."""
    agg_exprs = [
        "min(year) AS first",
        "max(year) AS last",
        f"coalesce(sum({weight}), 0) AS n_rows",
    ]
    return counts_df.selectExpr(*agg_exprs).first().asDict()


def filter_by_level(counts_df: DataFrame, *levels: str) -> DataFrame:
    """Return rows at the given geographic levels, regardless of zone code."""
    return counts_df.filter(F.col("level").isin(*levels))


def filter_zoned_rows(counts_df: DataFrame, *levels: str) -> DataFrame:
    """Return rows with a non-null level and zone, optionally restricted to ``levels``."""
    zoned_df = counts_df.filter("level IS NOT NULL AND zone IS NOT NULL")
    return filter_by_level(zoned_df, *levels) if levels else zoned_df


def add_year_pushdown_barrier(counts_df: DataFrame) -> DataFrame:
    """Block predicate pushdown on ``year`` to avoid repeated parsing. Rows are unchanged.

    Spark would otherwise inline the parsing expression into every filter and join condition on
    ``year``. It cannot push these through a generator, so the year is parsed once, and only for
    rows that pass all other filters.
    """
    return counts_df.withColumn("year", F.expr("explode(array(year))"))


def filter_by_years(counts_df: DataFrame, years: Span) -> DataFrame:
    """Return rows within the given year range."""
    return add_year_pushdown_barrier(counts_df).filter(years.contains("year"))


def published(staged_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Return the national rows used by the series and the export. Any non-null count qualifies."""
    not_null_condition = "name IS NOT NULL AND births IS NOT NULL AND sex IS NOT NULL"
    return filter_by_years(
        filter_by_level(staged_df, NATION).filter(not_null_condition), years
    )


def filter_valid_rows(staged_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Return rows valid for analysis: non-null name and sex, year in range and positive count."""
    return filter_by_years(
        staged_df.filter("name IS NOT NULL AND births > 0 AND sex IS NOT NULL"), years
    )
