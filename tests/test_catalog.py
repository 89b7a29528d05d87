"""Test that queries that persist results reuse a bounded set of databases across runs."""

import gc

from panelkit.queries.loading import stage_counts
from panelkit.sources.warehouse import MARTS, STAGING, Warehouse
from tests.compare import collect_row_multiset


def test_scratch_warehouses_start_empty_and_do_not_leak_databases(spark):
    initial_db_count = spark.sql("SHOW DATABASES").count()
    results = []
    for n_rows in range(5):
        warehouse = Warehouse.scratch(spark)
        table, view = (
            f"{warehouse.prefix}{layer}.numbers" for layer in (MARTS, STAGING)
        )
        assert not spark.catalog.tableExists(table) and not spark.catalog.tableExists(
            view
        )
        warehouse.replace(MARTS, "numbers", spark.range(n_rows))
        results.append(
            warehouse.publish_view(STAGING, "numbers", f"SELECT * FROM {table}")
        )
        del warehouse
    assert spark.sql("SHOW DATABASES").count() <= initial_db_count + 2
    assert [result.count() for result in results] == list(range(5))


def test_active_warehouses_have_unique_prefixes(spark):
    warehouses = [Warehouse.scratch(spark) for _ in range(20)]
    assert len({warehouse.prefix for warehouse in warehouses}) == 20


def test_result_is_unchanged_when_later_query_reuses_table_names(
    spark, odd_dir, empty_dir
):
    staged_df = stage_counts(spark, odd_dir)
    rows = collect_row_multiset(staged_df.select("*"))
    gc.collect()
    new_warehouses = [Warehouse.scratch(spark) for _ in range(40)]
    del new_warehouses
    assert stage_counts(spark, empty_dir).isEmpty()
    assert rows and collect_row_multiset(staged_df) == rows
