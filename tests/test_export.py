"""Test the exported files from a consumer's perspective, using plain Python."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from panelkit.plans.staging import published, stage_raw_counts
from panelkit.queries import exports
from panelkit.queries.inputs import STAGED_SQL, published_sql
from panelkit.queries.models import REGIONAL_GAP_SQL, YEARLY_DIVERSITY_SQL
from panelkit.queries.runs import RUN_SUMMARIES_SQL
from panelkit.session import create_local_dataframe
from panelkit.sources.lineage import build_file_inventory
from panelkit.sources.store import VersionedFolder
from panelkit.sources.tables import COUNTS_SCHEMA, table_path
from tests.compare import collect_row_multiset, initial, fetch_sql_rows
from tests.tables import make_clean_edition

PAIRS_SCHEMA = "name string, sex string, year int, births bigint"


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def build_expected_export(data_dir, table="name_counts", last_year=2025):
    """Return the published rows as ``{name: {sex: [[year, births], ...]}}``."""
    query = f"SELECT name, sex, year, births FROM ({published_sql(table, last_year)})"
    series_by_name = defaultdict(lambda: defaultdict(list))
    for name, sex, *pair in sorted(fetch_sql_rows(query, data_dir)):
        series_by_name[name][sex].append(pair)
    return dict(series_by_name)


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "the [export]"))


@pytest.fixture
def staged(spark):
    return stage_raw_counts(
        create_local_dataframe(spark, make_clean_edition(), COUNTS_SCHEMA)
    )


def test_every_name_round_trips_through_its_shard(spark, data_dir):
    expected = [
        (initial(name), name, json.dumps(series).replace(" ", ""))
        for name, series in build_expected_export(data_dir).items()
    ]
    assert collect_row_multiset(
        exports.export_series_shards(spark, data_dir)
    ) == Counter(expected)


def test_changes_between_editions_are_counted_per_shard(spark, data_dir):
    old = build_expected_export(data_dir, "name_counts_prior", 2024)
    new = build_expected_export(data_dir)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for name in old.keys() | new.keys():
        change_flags = [
            name not in old,
            name not in new,
            old.get(name) != new.get(name),
            True,
        ]
        expected[initial(name)][change_flags.index(True)] += 1
    report = exports.republish_changed_shards(spark, data_dir).collect()
    assert {row.shard: list(row[1:5]) for row in report} == expected


def test_bundle_lists_every_document(spark, data_dir):
    n_names, n_pairs = Counter(), Counter()
    for name, series in build_expected_export(data_dir).items():
        n_names[initial(name)] += 1
        n_pairs[initial(name)] += sum(map(len, series.values()))
    documents = exports.export_site_bundle(spark, data_dir).collect()
    assert all(row.n_bytes > 0 for row in documents)
    assert Counter(row[:3] for row in documents) == Counter(
        [
            *((f"series/{shard}", n_names[shard], n_pairs[shard]) for shard in n_names),
            ("diversite", len(fetch_sql_rows(YEARLY_DIVERSITY_SQL, data_dir)), None),
            ("ecart_regions", len(fetch_sql_rows(REGIONAL_GAP_SQL, data_dir)), None),
            ("metadata", 1, None),
        ]
    )


def test_manifest_describes_source_and_latest_readable_run(spark, data_dir):
    [source_stats] = fetch_sql_rows(
        f"SELECT min(year), max(year), count(*) FROM ({STAGED_SQL})", data_dir
    )
    [export_stats] = fetch_sql_rows(
        f"SELECT count(*) FROM ({published_sql()})", data_dir
    )
    runs = fetch_sql_rows(
        f"SELECT command, version, n_tests FROM ({RUN_SUMMARIES_SQL}) JOIN run_logs USING (log_id)"
        " WHERE readable ORDER BY collected_at DESC, log_id DESC",
        data_dir,
    )
    files = build_file_inventory(spark, table_path(data_dir, "name_counts")).collect()
    [manifest] = exports.export_manifest(spark, data_dir).collect()
    assert manifest[:4] == (*source_stats, *export_stats)
    assert manifest.source_sha256 == min(file.sha256 for file in files)
    assert manifest[5:8] == (runs[0] if runs else (None, None, None))
    assert re.fullmatch(r"[\d-]{10}T[\d:]{8}\+00:00", manifest.generated_at)
    for timestamp in (manifest.loaded_at, manifest.generated_at):
        assert abs(datetime.now(UTC) - datetime.fromisoformat(timestamp)) < timedelta(
            minutes=10
        )


def test_browser_files_are_listed(spark, data_dir):
    files = dict(
        exports.export_browser_files(spark, data_dir).drop("n_bytes").collect()
    )
    assert files.pop("diversite.json") == len(
        fetch_sql_rows(YEARLY_DIVERSITY_SQL, data_dir)
    )
    assert files.pop("ecart_regions.json") == len(
        fetch_sql_rows(REGIONAL_GAP_SQL, data_dir)
    )
    assert files.pop("metadata.json") == 11
    assert files.pop("series.json") == len(files)
    assert sorted(files.values()) == sorted(
        Counter(map(initial, build_expected_export(data_dir))).values()
    )
