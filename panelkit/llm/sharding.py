"""Split rows into contiguous shards of roughly equal byte size, using only Spark built-ins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.prefix_sums import prefix_sums, unpack_rows


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position in the shard), both zero-based.

    Rows are sorted by ``order_by`` and split into equal ranges of cumulative ``size``, which
    defaults to :func:`stored_size`. Each row is assigned to the shard containing its midpoint, so
    no shard deviates from the target size by more than the largest row. A row larger than the
    target size can leave a shard empty.

    Null keys sort last, ties are broken by row content, and duplicate rows each get a slot. A null
    or negative size counts as 0. Every column is shuffled, so pass only those that you need.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    running_totals = prefix_sums(
        df, order_by, F.greatest(stored_size() if size is None else size, F.lit(0))
    )
    doubled_midpoint = "CAST(2 * before + amount AS decimal(20, 0))"
    shard_expr = f"int(least({doubled_midpoint} * {n_shards} DIV greatest(2 * total, 1), {n_shards - 1}))"
    sharded = running_totals.withColumn("shard", F.expr(shard_expr))
    shard_offsets = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return unpack_rows(
        sharded.join(F.broadcast(shard_offsets), "shard"),
        shard=F.col("shard"),
        slot=F.col("rank") - F.col("first"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. File names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
