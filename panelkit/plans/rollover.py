"""Refresh all outputs that depend on the edition's last year from that single setting."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from panelkit.edition import edition_years
from panelkit.plans import invariants, shards
from panelkit.plans.build import stored_models
from panelkit.plans.ingest import open_delivery
from panelkit.plans.marts import NATIONAL_SERIES, REGIONAL_GAP, YEARLY_DIVERSITY
from panelkit.plans.staging import stage_raw_counts
from panelkit.session import run_concurrently
from panelkit.sources.schema import read_delivery
from panelkit.sources.tables import COUNTS_SCHEMA
from panelkit.sources.warehouse import MARTS, Warehouse
from panelkit.streaming.counts import start_regional_gap, start_yearly_diversity
from panelkit.streaming.files import read_file_stream

log = logging.getLogger(__name__)

COVERAGE_CHECKS = {
    "check_continuous_years": invariants.broken_levels,
    "check_zone_coverage": invariants.broken_zones,
}
STREAMS = {
    "stream_regional_gap": start_regional_gap,
    "stream_yearly_diversity": start_yearly_diversity,
}
SHARD_EXPORT_NAME = "export_series_shards"


def roll_over(
    source_path: str, warehouse: Warehouse, last_year: int
) -> dict[str, DataFrame]:
    """Refresh tables, coverage checks, shards and streams through ``last_year``.

    Returns the stored outputs by name. Checks are non-blocking; levels and zones whose data ends
    before ``last_year`` trigger a warning. Streams resume from their checkpoints and read each
    file only once. Reruns are idempotent.
    """
    spark = warehouse.spark
    years = edition_years(last_year)
    origin = open_delivery(spark, source_path).origin
    models = stored_models(
        warehouse, stage_raw_counts(read_delivery(spark, source_path)), years, origin
    )

    def run_coverage_check(name: str) -> DataFrame:
        violations_df = COVERAGE_CHECKS[name](models.staged_summary(), years)
        stored_df = warehouse.replace(MARTS, name, violations_df)
        if n_stale := stored_df.filter(f"last_year < {last_year}").count():
            log.warning("%s lists %d that lack the year %d", name, n_stale, last_year)
        return stored_df

    def run_stream(name: str) -> DataFrame:
        table = warehouse.table(MARTS, name)
        stream_df = read_file_stream(spark, source_path, COUNTS_SCHEMA)
        STREAMS[name](stream_df, table, years=years).awaitTermination()
        return table.read()

    def export_series() -> DataFrame:
        shards.export_shards(warehouse.export, models.series().filter("published"))
        return shards.read_pairs(warehouse.export)

    jobs = {
        NATIONAL_SERIES: models.series,
        YEARLY_DIVERSITY: models.diversity,
        REGIONAL_GAP: models.gap,
        SHARD_EXPORT_NAME: export_series,
        **{name: partial(run_coverage_check, name) for name in COVERAGE_CHECKS},
        **{name: partial(run_stream, name) for name in STREAMS},
    }
    return dict(zip(jobs, run_concurrently(spark, list(jobs.values()))))
