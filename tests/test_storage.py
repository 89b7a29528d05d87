"""Tests for stored tables, catalog registration and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelkit.session import run_concurrently
from panelkit.sources.scratch import (
    briefly_measured,
    materialize_to_parquet,
    get_scratch_root,
)
from panelkit.sources.store import StoredTable
from panelkit.sources.warehouse import MARTS, Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "odd [name] 100%"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(spark.range(2))
    table.replace(spark.range(5, 7))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [5, 6])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(0, 9, 1, 1).filter("isnull(assert_true(id < 8))"))
    assert ids(table.read()) == [0, 1]
    assert table.superseded() == []


def test_row_count_mismatch_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(OSError, match="3 rows were written instead of 4"):
        table.replace(spark.range(3), expected_rows=4)
    assert ids(table.read()) == [0, 1]


def test_interrupted_write_is_ignored_and_listed_as_superseded(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(KeyboardInterrupt), table.publish() as uncommitted_dir:
        spark.range(9).write.parquet(f"{uncommitted_dir}/part=all")
        raise KeyboardInterrupt
    assert ids(table.read()) == [0, 1]
    assert table.superseded() == [uncommitted_dir]


def test_conflicting_concurrent_commit_is_rejected(spark, table):
    with pytest.raises(FileExistsError), table.publish():
        StoredTable(spark, table.root).replace(spark.range(1))
    assert ids(table.read()) == [0]


def test_partitions_are_replaced_and_cleared_independently(spark, table):
    partition_expr = F.expr("id DIV 10")
    table.replace_parts(spark.range(0, 30, 10), partition_expr)
    partitions_before = table.parts()
    table.files.create_text(f"{table.root}/someone else's/notes.txt", "")
    table.replace_parts(spark.range(11, 13), partition_expr, only=["1", "2"])
    assert ids(table.read()) == [0, 11, 12]
    assert ids(table.read(["1", "7"])) == [11, 12]
    assert table.parts()["part=0"] == partitions_before["part=0"]
    assert table.superseded() == [
        partitions_before["part=1"],
        partitions_before["part=2"],
    ]


def test_append_with_same_label_is_idempotent(spark, table):
    for label, start in [("a", 0), ("b", 1), ("b", 1)]:
        table.append(spark.range(start, start + 1), label)
    assert ids(table.read()) == ids(StoredTable(spark, table.root).read()) == [0, 1]
    assert "part=a" not in table.files.read_text(f"{table.root}/_commits/00000003.json")


def test_cleanup_removes_only_files_from_current_run(spark, table):
    table.replace(spark.range(1))
    previous_run_path = table.location()
    current_run_table = StoredTable(spark, table.root)
    current_run_table.replace(spark.range(2))
    current_run_path = current_run_table.location()
    current_run_table.replace(spark.range(3))
    current_run_table.remove_own_superseded()
    assert table.files.exists(previous_run_path)
    assert not table.files.exists(current_run_path)
    assert ids(current_run_table.read()) == ids(table.read()) == [0, 1, 2]


def test_catalog_reflects_data_and_schema_changes(spark, warehouse):
    table_name = f"{warehouse.prefix}marts.numbers"
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(3).withColumn("note", F.lit("x")),
    ):
        warehouse.replace(MARTS, "numbers", df)
        assert sorted(spark.table(table_name).collect()) == df.collect()


def test_stored_table_can_be_registered_under_another_prefix(spark, warehouse):
    warehouse.replace(MARTS, "numbers", spark.range(2))
    reopened = Warehouse(spark, warehouse.root, prefix=f"other_{warehouse.prefix}")
    assert ids(spark.table(reopened.register(MARTS, "numbers"))) == [0, 1]


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.prefix}marts")
    spark.range(4).write.saveAsTable(f"{warehouse.prefix}marts.numbers")
    with pytest.raises(ValueError, match="something else"):
        warehouse.replace(MARTS, "numbers", spark.range(1))
    assert spark.table(f"{warehouse.prefix}marts.numbers").count() == 4


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_temporary_materialization_cleans_up_files(spark):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("lookup-*"))
    with briefly_measured(spark.range(3)) as df:
        assert ids(df) == [0, 1, 2]
    assert set(scratch_dir.glob("lookup-*")) == paths_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
