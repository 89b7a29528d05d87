"""Pairwise cosine similarity for a small number of items with high-dimensional features."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.vectors import runs, sparse_vectors
from panelkit.sources.scratch import eager_checkpoint


def cosine_matrix(
    df: DataFrame,
    group_col: str,
    item_col: str,
    feature_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Compute cosine ``similarity`` and shared feature count (``n_shared``) for item pairs per group.

    Each pair appears once, with ``<item_col>_a < <item_col>_b``. Values must be positive.

    Features are partitioned across tasks. Each batch produces a small item-by-item partial Gram
    matrix, and Spark sums the results. This avoids a self-join, which would emit one row per item
    pair for every shared feature.
    """
    dtypes = dict(df.dtypes)
    vectors_df = sparse_vectors(
        df, [group_col, *feature_cols], F.col(item_col), value_col
    )
    partial_gram_df = (
        vectors_df.select(group_col, "entries")
        .sortWithinPartitions(group_col)
        .mapInArrow(
            _compute_partial_gram,
            f"`{group_col}` {dtypes[group_col]}, a {dtypes[item_col]}, b {dtypes[item_col]}, dot double, shared bigint",
        )
    )
    gram_df = eager_checkpoint(
        partial_gram_df.groupBy(
            group_col, F.expr("least(a, b) AS a"), F.expr("greatest(a, b) AS b")
        ).agg(F.expr("sum(dot) AS dot"), F.expr("sum(shared) AS shared"))
    )
    # Pairs with no shared features have no Gram entry, so generate all pairs from the diagonal.
    diagonal_df = gram_df.filter("a = b")
    left_df = diagonal_df.selectExpr(f"`{group_col}`", "a", "dot AS square_a")
    right_df = diagonal_df.selectExpr(f"`{group_col}`", "b", "dot AS square_b")
    pairs_df = (
        left_df.join(right_df, group_col)
        .filter("a < b")
        .join(gram_df, [group_col, "a", "b"], "left")
    )
    return pairs_df.selectExpr(
        f"`{group_col}`",
        f"a AS `{item_col}_a`",
        f"b AS `{item_col}_b`",
        "coalesce(shared, 0) AS n_shared",
        "coalesce(dot, 0) / sqrt(square_a * square_b) AS similarity",
    )


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group_slice in runs(batch.column(0)):
            groups, entries = batch[group_slice].columns
            flat_entries = entries.flatten()
            items = flat_entries.field("position").dictionary_encode()
            matrix = np.zeros((len(entries), len(items.dictionary)))
            indices = (
                entries.value_parent_indices().to_numpy(),
                items.indices.to_numpy(),
            )
            matrix[indices] = flat_entries.field("value").to_numpy()
            indicators = np.sign(matrix)
            dot_products = matrix.T @ matrix
            shared_counts = indicators.T @ indicators
            a, b = np.nonzero(np.triu(shared_counts))
            yield pa.record_batch(
                {
                    batch.schema.names[0]: pa.repeat(groups[0], len(a)),
                    "a": items.dictionary.take(a),
                    "b": items.dictionary.take(b),
                    "dot": dot_products[a, b],
                    "shared": shared_counts[a, b].astype(np.int64),
                }
            )
