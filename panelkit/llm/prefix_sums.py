"""Compute global running totals without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.scratch import materialize_to_parquet

# By default, to_json truncates timestamps to milliseconds, making distinct rows look identical.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], amount: Column
) -> DataFrame:
    """Compute the global rank and exclusive prefix sum of ``amount`` for each row.

    Returns the original ``row`` as a struct, with its ``amount``, its ``rank``, the sum of the
    preceding rows as ``before``, and the grand ``total``.

    Rows are range-partitioned by ``order_by``, ascending with nulls last, and ties are broken by
    a hash of the row. Partition totals determine each partition's starting offset. To avoid skew,
    identical rows are aggregated into a count before the shuffle; they get consecutive ranks.
    """
    sort_keys = [expr for key in order_by for expr in (F.isnull(key), key)]
    keyed_rows = df.select(
        F.struct(
            *sort_keys, F.xxhash64(F.to_json(F.struct("*"), TIMESTAMP_FORMAT_OPTIONS))
        ).alias("key"),
        F.struct("*").alias("row"),
        amount.cast("long").alias("amount"),
    )
    distinct_rows = keyed_rows.groupBy("key", "amount").agg(
        F.first("row").alias("row"), F.count("*").alias("copies")
    )
    partitioned = materialize_to_parquet(
        distinct_rows.repartitionByRange("key").withColumn(
            "part", F.spark_partition_id()
        )
    )

    weight = F.col("amount") * F.col("copies")
    partition_totals = partitioned.groupBy("part").agg(
        F.sum("copies").alias("n"), F.sum(weight).alias("weight")
    )
    # One row per partition, so this window and the broadcast do not grow with the row count.
    all_partitions = Window.partitionBy(F.col("part") < 0)
    preceding_partitions = all_partitions.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = partition_totals.select(
        "part",
        F.zeroifnull(F.sum("n").over(preceding_partitions)).alias("rank"),
        F.zeroifnull(F.sum("weight").over(preceding_partitions)).alias("before"),
        F.sum("weight").over(all_partitions).alias("total"),
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = partitioned.join(
        F.broadcast(partition_offsets), "part"
    ).withColumns(
        {
            "rank": F.col("rank") + F.zeroifnull(F.sum("copies").over(preceding_rows)),
            "before": F.col("before")
            + F.zeroifnull(F.sum(weight).over(preceding_rows)),
        }
    )
    return _explode_copies(running_totals).selectExpr(
        "row",
        "amount",
        "rank + copy AS rank",
        "before + copy * amount AS before",
        "total",
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to bound the array size."""
    blocks = df.withColumn("copy", F.expr("explode(sequence(0L, copies - 1, 65536L))"))
    copy_range_expr = "sequence(copy, least(copy + 65535, copies - 1))"
    return blocks.withColumn("copy", F.expr(f"explode({copy_range_expr})"))


def unpack_rows(running_totals: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns after :func:`prefix_sums`, adding or replacing ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return running_totals.select(row.alias("row")).select("row.*")
