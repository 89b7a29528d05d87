"""Test schema validation, file fingerprints, the raw table, the staging view and quarantine."""

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from panelkit.queries import loading
from panelkit.queries.streams import stream_ingest_counts
from panelkit.sources.lineage import build_file_inventory
from panelkit.sources.tables import COUNT_COLUMNS, table_path
from panelkit.streaming.counts import start_ingest
from tests.compare import collect_row_multiset
from tests.tables import make_clean_edition, write_data_folder, write_parquet


def sha256(path):
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def list_table_files(data_dir, table):
    path = Path(table_path(data_dir, table))
    return list(path.iterdir()) if path.is_dir() else [path]


def test_raw_ingest_preserves_rows_and_adds_source_file_hash(spark, data_dir):
    expected = Counter()
    for file in list_table_files(data_dir, "name_counts"):
        digest = sha256(file)
        expected.update(
            (*row.values(), digest) for row in pq.read_table(file).to_pylist()
        )
    raw_df = loading.ingest_raw_counts(spark, data_dir)
    assert collect_row_multiset(raw_df.drop("_loaded_at")) == expected
    load_times = [row[0] for row in raw_df.select("_loaded_at").distinct().collect()]
    assert len(load_times) <= 1 and None not in load_times


def test_every_file_is_fingerprinted(spark, data_dir):
    expected = [
        (
            table,
            file.name,
            file.stat().st_size,
            pq.read_metadata(file).num_rows,
            sha256(file),
        )
        for table in loading.EDITION_TABLES
        for file in list_table_files(data_dir, table)
    ]
    assert collect_row_multiset(
        loading.fingerprint_source_files(spark, data_dir)
    ) == Counter(expected)


def test_inventory_skips_marker_files_and_includes_copies_in_subdirectories(
    spark, tmp_path
):
    names = ["a b+c%20.parquet", "batch=1/é.parquet"]
    for name in names:
        write_parquet(tmp_path / name, make_clean_edition())
    (tmp_path / "_SUCCESS").write_text("done")
    (tmp_path / ".hidden").write_text("x")
    inventory_df = build_file_inventory(spark, f"{tmp_path}/").select(
        "file_name", "n_rows", "sha256"
    )
    assert sorted(inventory_df.collect()) == [
        (name, 45, sha256(tmp_path / name)) for name in names
    ]


def test_inventory_hashes_entire_file_regardless_of_size_or_name(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1k")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = [("1", str(n**3), "1950", "REG", "11", n, n) for n in range(50_000)]
    sizes = {"small.parquet": 0, "a b+é/large%20.gz": 45, "plain": 50_000, "x.zstd": 7}
    files = {
        name: write_parquet(tmp_path / name, rows[:size])
        for name, size in sizes.items()
    }
    inventory_df = build_file_inventory(spark, str(tmp_path)).select(
        "file_name", "n_rows", "sha256"
    )
    assert collect_row_multiset(inventory_df) == Counter(
        (name, sizes[name], sha256(files[name])) for name in sizes
    )


def test_schema_report_distinguishes_editions_from_other_tables(spark, odd_dir):
    report = loading.schema_contract_report(spark, odd_dir).collect()
    assert ("name_counts", "valeur", "present", 6, "int", True) in report
    assert ("count_revisions", "issued_at", "extra", 2, "timestamp_ntz", True) in report
    assert ("birth_totals", "commune_id", "extra", 1, "bigint", False) in report
    assert [row for row in report if row.status == "missing"] == [
        ("birth_totals", name, "missing", None, None, False)
        for name in sorted(COUNT_COLUMNS)
    ]
    assert len(report) == 7 + 7 + 12 + 12
