"""Test that per-task memory and shuffle size stay small as the input grows."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from panelkit.operators.checks import find_duplicate_candidates
from panelkit.plans.registry import impute_registry_nulls
from panelkit.queries.diversity import top_names_per_zone, zone_diversity
from panelkit.queries.registry import detect_series_breaks
from panelkit.queries.revisions import edition_cell_diff
from panelkit.session import create_local_dataframe, clone_session
from panelkit.sources.tables import REGISTRY_SCHEMA
from panelkit.sources.warehouse import RAW
from tests.compare import collect_row_multiset
from tests.tables import make_clean_edition, write_data_folder, write_parquet


class Write(NamedTuple):
    path: str
    plan: str
    open_files: int
    shuffle_partitions: int


@pytest.fixture
def writes(monkeypatch, capsys, setting):
    """Record every Parquet write in a test, with the session defaulting to sort-based writes."""
    setting("spark.sql.maxConcurrentOutputFileWriters", "0")
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        writer._df.explain()
        conf_keys = (
            "spark.sql.maxConcurrentOutputFileWriters",
            "spark.sql.shuffle.partitions",
        )
        conf_values = (int(writer._df.sparkSession.conf.get(key)) for key in conf_keys)
        recorded_writes.append(Write(path, capsys.readouterr().out, *conf_values))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def get_shuffle_partitions(df):
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def test_registry_imputation_fills_forward_and_backward_with_one_sort(spark, capsys):
    rows = [
        (1, None, 1950, None, None),
        (1, "01", 1951, 10, 20),
        (1, None, 1952, None, None),
        (1, "02", 1953, 30, 60),
        (1, "02", 1954, None, 8),
    ]
    imputed_df = impute_registry_nulls(
        create_local_dataframe(spark, rows, REGISTRY_SCHEMA)
    )
    imputed_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert sorted(imputed_df.collect()) == [
        (1, "01", 1950, 10, 20),
        (1, "01", 1951, 10, 20),
        (1, "01", 1952, 20, 40),
        (1, "02", 1953, 30, 60),
        (1, "02", 1954, 4, 8),
    ]


def test_single_duplicate_does_not_flag_entire_series(spark):
    df = create_local_dataframe(
        spark, [("a", t) for t in [*range(64), 7]], "key string, t int"
    )
    assert collect_row_multiset(find_duplicate_candidates(df, ["key"], "t")) == {
        ("a", 7): 2
    }


@pytest.mark.parametrize("n_rows", [0, 5000])
def test_written_row_count_is_pushed_down_to_parquet_footers(
    spark, warehouse, monkeypatch, capsys, setting, n_rows
):
    setting("spark.sql.files.maxPartitionBytes", "1k")
    input_df = spark.range(n_rows)
    original_count = type(input_df).count

    def explain_and_count(df):
        df.groupBy().count().explain()
        return original_count(df)

    monkeypatch.setattr(type(input_df), "count", explain_and_count)
    warehouse.table(RAW, "numbers").replace(
        input_df, apart=input_df.id < 9, expected_rows=n_rows
    )
    assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out


def test_table_name_dropped_in_cloned_session_is_reused_for_new_files(
    spark, warehouse, tmp_path
):
    for n_rows in (45, 3):
        source = write_parquet(
            tmp_path / f"{n_rows}.parquet", make_clean_edition()[:n_rows]
        )
        assert spark.table(warehouse.link(RAW, "linked", source)).count() == n_rows
        clone_session(spark, {}).sql(f"DROP TABLE {warehouse.prefix}raw.linked_files")
