"""Scalability tests for physical plans: predicate pushdown, shuffles, broadcasts and skew."""

import re

import pytest
from pyspark.sql import functions as F

from panelkit.operators.groups import total_by, with_share
from panelkit.operators.ordering import with_next, with_running_totals
from panelkit.plans import marts
from panelkit.plans.quality import build_quality_report
from panelkit.queries import diversity, exploration, trends
from panelkit.queries.inputs import load_published_counts, load_staged_counts
from panelkit.sources.scratch import materialize_to_parquet


@pytest.fixture
def plan(capsys, setting):
    """Return a function that captures a DataFrame's physical plan as text."""
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_key(spark):
    """Return a skewed DataFrame where one key accounts for a third of the rows."""
    return spark.range(0, 120_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS n"
    )


def get_largest_task_share(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_national_queries_push_down_filter_and_parse_year_once(spark, sample_dir, plan):
    plan_text = plan(marts.yearly_diversity(load_published_counts(spark, sample_dir)))
    assert "EqualTo(niveau_geographique,FRANCE)" in plan_text
    assert "rang" not in re.search("ReadSchema: .*", plan_text)[0]
    assert plan_text.count("RLIKE") == 1


def test_quality_report_scans_source_at_most_four_times(spark, sample_dir):
    staged = load_staged_counts(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_quality_report(staged.mapInArrow(count_rows, staged.schema))
    assert 0 < rows_read.value <= 4 * staged.count()


def test_name_lookup_pushes_down_filter(spark, sample_dir, plan):
    assert "EqualTo(prenom,A'LIA)" in plan(
        exploration.name_history(spark, sample_dir, "A'LIA")
    )


def test_dense_series_is_never_shuffled(spark, sample_dir, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = plan(marts.national_series(load_staged_counts(spark, sample_dir)))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n[ :+-]*(\w+)", plan_text)
    assert set(shuffle_inputs) == {"HashAggregate"}
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Window", plan_text)


@pytest.mark.parametrize("query", [diversity.top_names_per_zone, trends.name_movers])
def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan, query):
    assert re.search("WindowGroupLimit .* Partial", plan(query(spark, sample_dir)))


def test_materialized_lookup_is_broadcast_only_below_threshold(hot_key, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "64k")
    keys_df = hot_key.select("key").distinct()
    assert "BroadcastHashJoin" in plan(
        hot_key.join(materialize_to_parquet(keys_df.where("key < 99")), "key")
    )
    assert "SortMergeJoin" in plan(hot_key.join(materialize_to_parquet(keys_df), "key"))


def test_join_to_group_totals_splits_skewed_partition(hot_key, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    shares_df = with_share(hot_key, total_by(hot_key, ["key"], "n"), ["key"], "n")
    assert get_largest_task_share(shares_df) < 0.1


def test_ordering_operators_spread_hot_key_across_partitions(hot_key, setting):
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert get_largest_task_share(with_next(hot_key, ["key"], ["n"], "n")) < 0.1
    assert (
        get_largest_task_share(
            with_running_totals(hot_key, ["key"], ["n"], {"x": F.lit(1)})
        )
        < 0.1
    )
