"""Queries that write the JSON export and read it back."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR, edition_years
from panelkit.functions.json_text import compact_json
from panelkit.plans import browser, export, marts, shards
from panelkit.plans.build import build_unchecked
from panelkit.plans.ingest import open_delivery
from panelkit.plans.staging import published, stage_raw_counts
from panelkit.queries.inputs import (
    PUBLISHED_SQL,
    load_published_counts,
    load_staged_counts,
)
from panelkit.queries.models import REGIONAL_GAP_SQL, YEARLY_DIVERSITY_SQL
from panelkit.sources.scratch import new_scratch_path
from panelkit.sources.store import VersionedFolder
from panelkit.sources.tables import read_table, table_path
from panelkit.sources.warehouse import Warehouse


def _create_export_folder(spark: SparkSession) -> VersionedFolder:
    return VersionedFolder(spark, new_scratch_path(spark, "export"))


def export_series_shards(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Export the series shards and return each name's shard and series JSON."""
    folder = _create_export_folder(spark)
    shards.export_shards(folder, load_published_counts(spark, data_dir, last_year))
    entries = shards.read_shards(folder)
    return entries.select(
        "shard", "name", compact_json(entries.series).alias("series_json")
    )


def export_diversity_json(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Export the diversity JSON document and return its records in document order."""
    folder = _create_export_folder(spark)
    diversity = marts.yearly_diversity(
        load_published_counts(spark, data_dir, last_year)
    )
    export.export_summary(folder, export.DIVERSITY, diversity)
    return export.read_summary(folder, export.DIVERSITY)


def half_even_sql(expr: str, decimals: int) -> str:
    """Build the SQL that rounds a double half to even, using its shortest decimal form."""
    scaled = f"({expr})::VARCHAR::DECIMAL(31, 20) * {10**decimals}"
    is_tie = f"{scaled} - floor({scaled}) = 0.5"
    return f"if({is_tie}, 2 * round({scaled} / 2), round({scaled})::DOUBLE) / {10**decimals}"


DIVERSITY_DOCUMENT_SQL = f"""
SELECT (row_number() OVER (ORDER BY year, sex))::INTEGER AS item_no, * REPLACE (
    {half_even_sql("top_ten_share", 6)} AS top_ten_share,
    {half_even_sql("effective_names", 6)} AS effective_names
)
FROM ({YEARLY_DIVERSITY_SQL})
"""


def export_gap_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the regional gap JSON document and return its records in document order."""
    folder = _create_export_folder(spark)
    export.export_summary(
        folder, export.GAP, marts.regional_gap(load_staged_counts(spark, data_dir))
    )
    return export.read_summary(folder, export.GAP)


GAP_DOCUMENT_SQL = f"""
SELECT (row_number() OVER (ORDER BY year NULLS LAST))::INTEGER AS item_no,
       * REPLACE ({half_even_sql("gap_share", 6)} AS gap_share)
FROM ({REGIONAL_GAP_SQL})
"""


def _write_manifest(folder: VersionedFolder, data_dir: str, last_year: int) -> None:
    spark = folder.spark
    origin = open_delivery(spark, table_path(data_dir, "name_counts")).origin
    staged = load_staged_counts(spark, data_dir)
    run_logs = read_table(spark, data_dir, "run_logs")
    published_counts = published(staged, edition_years(last_year))
    export.export_manifest(folder, origin, staged, published_counts, run_logs)


def export_manifest(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Export the manifest and return its source, year range, row count and last run metadata."""
    folder = _create_export_folder(spark)
    _write_manifest(folder, data_dir, last_year)
    return export.read_manifest(folder)


def export_site_bundle(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build the analytical tables without quality checks, export them and list the documents."""
    warehouse = Warehouse.scratch(spark)
    origin = open_delivery(spark, table_path(data_dir, "name_counts")).origin
    build_unchecked(warehouse, load_staged_counts(spark, data_dir), last_year, origin)
    export.export_site(warehouse, read_table(spark, data_dir, "run_logs"))
    return export.list_documents(warehouse.export)


def export_browser_files(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Export the current edition, convert it to static files for the browser, and list them."""
    export_folder = _create_export_folder(spark)
    site_folder = _create_export_folder(spark)
    staged = load_staged_counts(spark, data_dir)
    published_counts = published(staged, edition_years(last_year))
    shards.export_shards(export_folder, published_counts)
    export.export_summary(
        export_folder, export.DIVERSITY, marts.yearly_diversity(published_counts)
    )
    export.export_summary(export_folder, export.GAP, marts.regional_gap(staged))
    _write_manifest(export_folder, data_dir, last_year)
    browser.write_browser_files(export_folder, site_folder)
    return browser.list_browser_files(site_folder)


def restore_series_from_export(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Rebuild the complete series with shares using only the shards and the diversity document."""
    folder = _create_export_folder(spark)
    published_counts = load_published_counts(spark, data_dir, last_year)
    shards.export_shards(folder, published_counts)
    export.export_summary(
        folder, export.DIVERSITY, marts.yearly_diversity(published_counts)
    )
    return export.restore_series(folder, edition_years(last_year))


RESTORED_SERIES_SQL = f"""
WITH facts AS ({PUBLISHED_SQL}),
cells AS (SELECT name, sex, year, sum(births)::BIGINT AS n FROM facts GROUP BY ALL),
totals AS (SELECT sex, year, nullif(sum(births), 0) AS total FROM facts GROUP BY ALL),
slots AS (
    SELECT name, sex, unnest(generate_series(1900, 2025))::INTEGER AS year
    FROM facts GROUP BY name, sex
)
SELECT name, sex, year, coalesce(n, 0) AS births, coalesce(n, 0) / total AS share
FROM slots LEFT JOIN cells USING (name, sex, year) LEFT JOIN totals USING (sex, year)
"""


def republish_changed_shards(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Export the prior edition, update it to the current one and return each shard's status."""
    folder = _create_export_folder(spark)
    prior_counts = stage_raw_counts(read_table(spark, data_dir, "name_counts_prior"))
    shards.export_shards(folder, published(prior_counts, edition_years(last_year - 1)))
    return shards.update_shards(
        folder, load_published_counts(spark, data_dir, last_year)
    )
