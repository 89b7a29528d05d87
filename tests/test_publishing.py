"""Tests for publishing and failure handling in the quality-gated build and end-to-end job."""

import json

import pytest
from pyspark.sql import functions as F

from panelkit.cli import main
from panelkit.sources.tables import table_path
from tests.tables import make_clean_edition, write_parquet


@pytest.fixture
def source(tmp_path):
    return write_parquet(tmp_path / "edition.parquet", make_clean_edition())


@pytest.fixture
def faulty_source(tmp_path):
    return write_parquet(
        tmp_path / "faulty.parquet", make_clean_edition() + make_clean_edition()[:1]
    )


def test_cli_runs_stages_individually(warehouse, source, capsys):
    common_args = [warehouse.root, "--prefix", warehouse.prefix]
    assert main(["build", *common_args]) == 1
    assert main(["ingest", source, *common_args]) == 0
    assert main(["build", *common_args, "--last-year", "1902"]) == 0
    assert main(["export", *common_args]) == 0
    capsys.readouterr()
    assert main(["site", warehouse.root]) == 0
    assert capsys.readouterr().out.strip() == f"{warehouse.root}/site/metadata.json"
    assert main(["files", warehouse.export.root]) == 0
    assert capsys.readouterr().out.count("live\t") == 7 + 3


def test_cli_exit_code_reports_whether_data_was_accepted(
    warehouse, source, faulty_source
):
    common_args = [warehouse.root, "--prefix", warehouse.prefix, "--last-year", "1902"]
    assert main(["check", source, "--last-year", "1902"]) == 0
    assert main(["check", faulty_source, "--last-year", "1902"]) == 1
    assert main(["publish", faulty_source, *common_args]) == 1
    assert main(["quarantine", faulty_source, *common_args]) == 0


def test_cli_runs_queries(spark, source, odd_dir, tmp_path, capsys):
    assert main(["explore", source]) == 0
    assert "rows_by_level" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        main(
            ["query", "checks.check_no_bucket_names", odd_dir, "--output", output_path]
        )
        == 0
    )
    assert {row.name for row in spark.read.parquet(output_path).collect()} == {
        "_",
        "_RARES",
    }
    with pytest.raises(SystemExit):
        main(["query", "checks.nothing", odd_dir])


def test_cli_passes_name_and_year_options_to_queries_and_lookups(
    spark, source, odd_dir, capsys
):
    def run_cli(*args):
        assert main(list(args)) == 0
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]]

    assert run_cli("lookup", source, "--name", "A'LIA") == [
        ["A'LIA", "1900", "2", "10"]
    ]
    assert [row[2] for row in run_cli("lookup", source, "--year", "1902")] == [
        "LUC",
        "EMMA",
    ]
    zone_args = ["--zones", table_path(odd_dir, "geo_zones")]
    assert sorted(
        run_cli("lookup", source, "--name", "A'LIA", "--year", "1900", *zone_args)
    ) == [
        ["A'LIA", "F", "1900", "FRANCE", "F", "published", "10", "0.1", "MARIE"],
        ["A'LIA", "M", "1900", "FRANCE", "F", "absent", "0", "0.0", "SIMON"],
    ]
    assert len(run_cli("lookup", source, "--requests", source, *zone_args)) == 45
    history = run_cli(
        "query", "exploration.name_history", odd_dir, "--name", "OUTSIDER"
    )
    assert history == [["1899", "1", "5"]]
    diversity = run_cli(
        "query", "models.yearly_diversity", odd_dir, "--last-year", "2026"
    )
    assert max(row[0] for row in diversity) == "2026"
    assert len(run_cli("query", "checks.check_not_null", odd_dir)) > 100
