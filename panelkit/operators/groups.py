"""Skew-tolerant group aggregations and joins that never load a whole group into one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to full parallelism before a step that multiplies the row count.

    Adaptive query execution sizes partitions by their input, so it does not account for fan-out.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, F.xxhash64(*keys))


def total_by(df: DataFrame, keys: Sequence[str | Column], value_col: str) -> DataFrame:
    """Sum ``value_col`` per group, keeping the column name."""
    return df.groupBy(*keys).agg(F.expr(f"sum(`{value_col}`) AS `{value_col}`"))


def attach(rows: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to ``figures``, which must have at most one row per group.

    The join is null-safe, matching ``groupBy`` semantics. This also preserves a shuffle between
    the join and any aggregation that produced ``figures``, which Spark needs in order to split
    skewed partitions.
    """
    right_keys = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined = rows.join(
        figures.withColumnsRenamed(right_keys), F.expr(join_condition), "left"
    )
    return joined.drop(*right_keys.values())


def with_share(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    value_col: str,
    share_col: str = "share",
) -> DataFrame:
    """Add each row's share of its group's :func:`total_by`, or null if that is zero or missing."""
    joined = attach(rows, totals.withColumnRenamed(value_col, "_total"), keys)
    return joined.withColumn(share_col, F.try_divide(value_col, "_total")).drop(
        "_total"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark plans this as a window group limit: each task keeps ``k`` rows per group before the
    shuffle, so large groups do not cause skew after it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")
