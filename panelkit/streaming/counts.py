"""Streaming jobs for an edition that is delivered incrementally. Late rows are never dropped.

Yearly aggregates are maintained for all years, and the edition's year range only filters the
output. A stream restarted with a later end year therefore already has that year's earlier rows.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.edition import MAX_REGIONAL_GAP, NATION, REGION, YEARS
from panelkit.functions.numbers import gap_out_of_bounds
from panelkit.functions.periods import Span
from panelkit.operators.concentration import histogram
from panelkit.plans.marts import compute_diversity_indices, compare_national_to_regional
from panelkit.plans.staging import (
    COHORT_KEYS,
    filter_by_level,
    published,
    stage_raw_counts,
    filter_valid_rows,
)
from panelkit.sources.lineage import (
    SOURCE_FILE,
    fingerprint_files,
    source_file,
    uri_pattern,
    with_lineage,
)
from panelkit.sources.scratch import eager_checkpoint
from panelkit.sources.store import StoredTable
from panelkit.streaming.files import start_foreach_batch

ALL_YEARS = Span(-(2**31), 2**31 - 1)


def start_ingest(
    raw: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Stage incoming rows and append them with lineage columns, exactly once.

    Each micro-batch is stored under its batch ID, so a replayed batch overwrites its own partition.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the source limits the number of files per micro-batch.
        files = [
            uri_pattern(uri)
            for [uri] in batch_df.select(SOURCE_FILE).distinct().collect()
        ]
        fingerprints_df = fingerprint_files(batch_df.sparkSession, files)
        lineage_df = with_lineage(
            batch_df, fingerprints_df, len(files), datetime.now(UTC)
        )
        table.append(stage_raw_counts(lineage_df), str(batch_id))

    return start_foreach_batch(
        raw.select("*", source_file()), table, append_batch, "append", every
    )


def start_regional_gap(
    raw: DataFrame, table: StoredTable, every: str | None = None, years: Span = YEARS
) -> StreamingQuery:
    """Maintain the regional gap and its ``status`` per year and sex. State is two sums per key."""
    gaps_df = compare_national_to_regional(
        filter_valid_rows(
            filter_by_level(stage_raw_counts(raw), NATION, REGION), ALL_YEARS
        ),
        COHORT_KEYS,
    )
    is_out_of_bounds = gap_out_of_bounds(
        "national_births", "regional_births", MAX_REGIONAL_GAP
    )
    status = (
        F.when(F.isnull("gap_share"), "incomplete")
        .when(is_out_of_bounds, "warn")
        .otherwise("pass")
    )

    def upsert(target: StoredTable, updates_df: DataFrame) -> None:
        _upsert_cohorts(target, updates_df.withColumn("status", status))

    return start_foreach_batch(
        gaps_df, table, _make_year_filtered_sink(years, table, upsert), "update", every
    )


def start_yearly_diversity(
    raw: DataFrame, table: StoredTable, every: str | None = None, years: Span = YEARS
) -> StreamingQuery:
    """Maintain the yearly diversity table. State is a histogram of counts and stores no names."""

    def upsert(target: StoredTable, bins_df: DataFrame) -> None:
        indices_df = compute_diversity_indices(bins_df, COHORT_KEYS)
        if target.exists():
            # The source is append-only, so a cohort has changed if and only if its row count grew.
            indices_df = indices_df.join(
                target.read(), [*COHORT_KEYS, "n_names"], "left_anti"
            )
        _upsert_cohorts(target, indices_df)

    histogram_df = histogram(
        published(stage_raw_counts(raw), ALL_YEARS), COHORT_KEYS, "births"
    )
    return start_foreach_batch(
        histogram_df,
        table,
        _make_year_filtered_sink(years, table, upsert),
        "complete",
        every,
    )


def _make_year_filtered_sink(
    years: Span, table: StoredTable, upsert: Callable[[StoredTable, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Build a sink that upserts into an all-years table and publishes ``years`` to ``table``.

    If the year range has changed, ``table`` is republished immediately, as no batch may follow.
    """
    all_years_table = StoredTable(table.spark, f"{table.root}/_all_years")
    year_range = [years.first, years.last]

    def publish_filtered() -> None:
        table.replace(
            all_years_table.read().filter(years.contains("year")), years=year_range
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(all_years_table, batch_df)
        all_years_table.remove_own_superseded()
        publish_filtered()

    if all_years_table.exists() and table.note("years") != year_range:
        publish_filtered()
    return process_batch


def _upsert_cohorts(table: StoredTable, df: DataFrame) -> None:
    if table.exists():
        # Checkpoint so that the stateful micro-batch is computed only once.
        updates_df = eager_checkpoint(df)
        df = (
            table.read()
            .join(updates_df, COHORT_KEYS, "left_anti")
            .unionByName(updates_df)
        )
    table.replace(df)
