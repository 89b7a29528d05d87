"""Ordered window functions over groups that are too large for one task.

A standard window sends each group to a single task. These operators range-partition rows by group
and sort keys into slices of roughly equal size, so a large group spans many slices. Each slice is
windowed independently, and per-slice aggregates carry the result across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.groups import attach
from panelkit.sources.scratch import eager_checkpoint

Order = Sequence[str | Column]


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the range partition ID as ``_slice``, checkpointing to keep the sampled bounds stable."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return eager_checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's cumulative sum ``running_<name>`` and group total ``total_<name>``.

    ``order_by`` must have no ties within a group. A constant measure of 1 gives the row number
    and the group size.
    """
    sliced = _assign_range_slices(df, keys, order_by)
    slice_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    subtotals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    offsets = subtotals.select(
        *slice_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_slices)).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    local_sums = sliced.withColumns(
        {
            f"_own_{name}": F.sum(col).over(running_window)
            for name, col in measures.items()
        }
    )
    return (
        local_sums.transform(attach, offsets, slice_keys)
        .withColumns(
            {
                f"running_{name}": F.expr(f"running_{name} + _own_{name}")
                for name in measures
            }
        )
        .drop("_slice", *(f"_own_{name}" for name in measures))
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``next_<value_col>``: the value in the group's next row, or null for its last row.

    ``order_by`` is ascending and must have no ties within a group.
    """
    sliced = _assign_range_slices(df, keys, order_by)
    # A group that crosses a boundary starts the next slice, so each slice's first row is enough.
    first_row = F.min(F.struct(*keys, *order_by, F.col(value_col).alias("_value")))
    slice_heads = (
        sliced.groupBy("_slice").agg(first_row.alias("head")).select("_slice", "head.*")
    )
    boundary_values = slice_heads.groupBy(*keys).agg(
        F.expr("sort_array(collect_list((_slice, _value))) AS _heads")
    )
    next_in_slice = F.lead(F.struct(value_col)).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    next_slice_sql = "get(filter(_heads, head -> head._slice > _slice), 0)._value"
    return (
        sliced.withColumn("_next", next_in_slice)
        .transform(attach, F.broadcast(boundary_values), keys)
        .withColumn(
            f"next_{value_col}",
            F.expr(f"IF(isnull(_next), {next_slice_sql}, _next.`{value_col}`)"),
        )
        .drop("_slice", "_next", "_heads")
    )
