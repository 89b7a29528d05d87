"""k-means on normalized count vectors, initialized from existing cluster assignments.

Lloyd's algorithm never increases the within-cluster sum of squares, so the result is at least as
compact as the initial clustering and needs no random seed. ``pyspark.ml`` offers neither property.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelkit.operators.vectors import accumulate, dense


def refine_clusters(
    vectors_df: DataFrame,
    width: int,
    init_cluster_col: str,
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Cluster vectors after normalizing each to sum to 1.

    ``init_cluster_col`` holds each row's initial cluster, from 0 to ``k - 1``. The result includes
    ``cluster_id`` and the ``distance`` to that cluster's centroid. The fraction of rows closer to
    another centroid is at most ``tolerance``. Checkpoint ``vectors_df`` first, as it is read once
    per iteration.
    """
    prev_centroids = None
    centroids, _ = _update_centroids(vectors_df, width, init_cluster_col, k, None, None)
    while True:
        next_centroids, moved_ratio = _update_centroids(
            vectors_df, width, init_cluster_col, k, prev_centroids, centroids
        )
        if moved_ratio <= tolerance:
            break
        prev_centroids, centroids = centroids, next_centroids

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _normalise_vectors(batch, width)
            cluster_ids = _assign_clusters(
                batch, vectors, init_cluster_col, prev_centroids
            )
            distances = np.linalg.norm(vectors - centroids[cluster_ids], axis=1)
            labelled = batch.append_column(
                "cluster_id", pa.array(cluster_ids, pa.int32())
            )
            yield labelled.append_column("distance", pa.array(distances)).drop_columns(
                "entries"
            )

    schema = StructType(list(vectors_df.drop("entries").schema))
    return vectors_df.mapInArrow(
        label_batches, schema.add("cluster_id", "integer").add("distance", "double")
    )


def _update_centroids(
    vectors_df: DataFrame,
    width: int,
    init_cluster_col: str,
    k: int,
    prev_centroids: np.ndarray | None,
    centroids: np.ndarray | None,
) -> tuple[np.ndarray, float]:
    """Return updated centroids and the fraction of rows reassigned since ``prev_centroids``."""

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = _normalise_vectors(batch, width)
        cluster_ids = _assign_clusters(batch, vectors, init_cluster_col, centroids)
        has_moved = cluster_ids != _assign_clusters(
            batch, vectors, init_cluster_col, prev_centroids
        )
        np.add.at(
            sums,
            cluster_ids,
            np.column_stack([vectors, np.ones(len(batch)), has_moved]),
        )

    sums = accumulate(
        vectors_df.select("entries", init_cluster_col), (k, width + 2), add_batch
    )
    totals, sizes, n_moved = np.split(sums, [width, width + 1], axis=1)
    # Place the centroid of an empty cluster at infinity so no rows are assigned to it.
    next_centroids = np.where(sizes > 0, totals / np.maximum(sizes, 1), np.inf)
    return next_centroids, n_moved.sum() / max(sizes.sum(), 1)


def _normalise_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    counts = dense(batch, width)
    return counts / counts.sum(axis=1, keepdims=True)


def _assign_clusters(
    batch: pa.RecordBatch,
    vectors: np.ndarray,
    init_cluster_col: str,
    centroids: np.ndarray | None,
) -> np.ndarray:
    if centroids is None:
        return batch[init_cluster_col].to_numpy()
    squared_distances = [
        np.square(vectors - centroid).sum(axis=1) for centroid in centroids
    ]
    # Round so ties break consistently across iterations, regardless of summation order.
    return np.round(squared_distances, 12).argmin(axis=0)
