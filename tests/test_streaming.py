"""Tests that streaming results match batch results regardless of micro-batching or restarts."""

import os
import shutil

import pytest
from panelkit.queries import streams
from panelkit.queries.inputs import STAGED_SQL
from panelkit.queries.models import YEARLY_DIVERSITY_SQL
from panelkit.sources.lineage import LINEAGE_COLUMNS, build_file_inventory
from panelkit.sources.store import StoredTable
from panelkit.sources.tables import COUNTS_SCHEMA, table_path
from panelkit.streaming import counts, revisions
from panelkit.streaming.files import read_file_stream
from tests.compare import collect_row_multiset

JOBS = {
    counts.start_ingest: ("name_counts", STAGED_SQL),
    counts.start_regional_gap: ("name_counts", streams.GAP_STATUS_SQL),
    counts.start_yearly_diversity: ("name_counts", YEARLY_DIVERSITY_SQL),
    revisions.start_merge: ("count_revisions", streams.LATEST_REVISIONS_SQL),
    revisions.start_quality: ("count_revisions", streams.REVISION_QUALITY_SQL),
}


def test_streamed_rows_include_source_file_checksum(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "name_counts")
    table = StoredTable(spark, str(tmp_path))
    query = counts.start_ingest(
        read_file_stream(spark, source, COUNTS_SCHEMA), table, "1 second"
    )
    query.processAllAvailable()
    query.stop()
    stored_df = table.read()
    assert tuple(stored_df.columns[-2:]) == LINEAGE_COLUMNS
    assert collect_row_multiset(
        stored_df.dropna(subset="_loaded_at").groupBy("_source_sha256").count()
    ) == collect_row_multiset(
        build_file_inventory(spark, source)
        .filter("n_rows > 0")
        .select("sha256", "n_rows")
    )
