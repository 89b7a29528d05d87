"""Approximate nearest neighbour search by cosine similarity over non-negative vectors.

Vectors are sorted by weighted MinHash signature, which places similar vectors close together
(an LSH forest: Bawa, Condie and Ganesan, WWW 2005), and compared within blocks of that ordering.
Blocks have a fixed size, so the work is linear and evenly distributed, even when a third of the
vectors are identical.

Accuracy is measured against the exact neighbours of a few hundred probe vectors, found by a full
scan. More orderings are searched until the probes reach the target accuracy. If accuracy improves
too slowly, the block size is increased as well.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.groups import top_k_per_group
from panelkit.operators.vectors import dense, runs
from panelkit.sources.scratch import eager_checkpoint

MATCH_SCHEMA = "pool string, item string, neighbour string, similarity double"


class _UnitVectors(NamedTuple):
    """Items from one pool and their L2-normalised vectors."""

    pool: str
    items: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate top-``k`` neighbour search over vectors of dimension ``width``.

    ``accuracy`` is the target fraction of results within ``slack`` of the exact cosine similarity
    at the same rank. Items are only compared within a pool. The number of pools must be small,
    since ``n_probes`` vectors per pool are sent to every task.
    """

    width: int
    k: int = 5
    slack: float = 0.05
    accuracy: float = 0.97
    block_size: int = 1024
    n_probes: int = 256
    first_orders: int = 3

    def run(self, vectors: DataFrame, pool: str, item: str) -> DataFrame:
        """Return ``(item, pool, place, neighbour, similarity)`` for each item's neighbours.

        ``vectors`` must have string keys and a sparse ``entries`` column.
        """
        points = eager_checkpoint(
            vectors.selectExpr(f"`{pool}` AS pool", f"`{item}` AS item", "entries")
        )
        probes = self._probes(points)
        ground_truth = eager_checkpoint(self._scan(points, probes))
        seeds = range(self.first_orders)
        neighbours = self._best(self._search(points, probes, seeds))
        search, previous_accuracy = self, 0.0
        while (
            current_accuracy := self._measured_accuracy(neighbours, ground_truth)
        ) < self.accuracy:
            if current_accuracy <= previous_accuracy and search is not self:
                raise ArithmeticError(
                    f"The search stopped improving at an accuracy of {current_accuracy:g}"
                )
            if 1 - current_accuracy > (1 - previous_accuracy) / 2:
                search = replace(search, block_size=2 * search.block_size)
            seeds = range(seeds.stop, 2 * seeds.stop)
            previous_accuracy = current_accuracy
            neighbours = self._best(
                search._search(points, probes, seeds).union(neighbours.drop("place"))
            )
        return neighbours.selectExpr(
            f"item AS `{item}`", f"pool AS `{pool}`", "place", "neighbour", "similarity"
        )

    def _probes(self, points: DataFrame) -> dict[str, _UnitVectors]:
        sample_size = max(self.n_probes, self.k + 1)
        sample = top_k_per_group(
            points, ["pool"], [F.xxhash64("item"), "item"], sample_size
        )
        batches = sample.toArrow().sort_by("pool").combine_chunks().to_batches()
        pools = (
            self._points(batch[run]) for batch in batches for run in runs(batch["pool"])
        )
        return {probes.pool: probes for probes in pools}

    def _scan(self, points: DataFrame, probes: dict[str, _UnitVectors]) -> DataFrame:
        """Compute each probe's exact top-``k`` similarities by brute force."""

        def compare_with_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (batch.sort_by("pool") for batch in batches):
                for run in runs(batch["pool"]):
                    candidates = self._points(batch[run])
                    yield self._matches(probes[candidates.pool], candidates)

        matches = points.mapInArrow(compare_with_probes, MATCH_SCHEMA)
        top_matches = top_k_per_group(
            matches, ["pool", "item"], [F.desc("similarity")], self.k
        )
        return top_matches.selectExpr(
            "pool", "item", "place", "similarity AS true_similarity"
        )

    def _search(
        self, points: DataFrame, probes: dict[str, _UnitVectors], seeds: range
    ) -> DataFrame:
        """Find each vector's best matches within its block, using one ordering per seed."""

        def add_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = np.square(dense(batch, self.width))
                for seed in seeds:
                    seeded_batch = batch.append_column(
                        "order_no", pa.repeat(seed, len(batch))
                    )
                    yield seeded_batch.append_column(
                        "signature", self._signatures(weights, seed)
                    )

        def compare_within_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in self._blocks(batch):
                    yield self._matches(block, block)
                    if len(block.items) <= self.k:
                        yield self._matches(block, probes[block.pool])

        hashed_points = points.mapInArrow(
            add_signatures,
            f"{points.schema.toDDL()}, order_no bigint, signature bigint",
        )
        sort_keys = ["order_no", "pool", "signature", F.xxhash64("item", "order_no")]
        sorted_points = hashed_points.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return sorted_points.mapInArrow(compare_within_blocks, MATCH_SCHEMA)

    def _best(self, matches: DataFrame) -> DataFrame:
        deduplicated = (
            matches.repartition("pool", "item")
            .groupBy("pool", "item", "neighbour")
            .agg(F.expr("max(similarity) AS similarity"))
        )
        order_by = [F.desc("similarity"), "neighbour"]
        return eager_checkpoint(
            top_k_per_group(deduplicated, ["pool", "item"], order_by, self.k)
        )

    def _measured_accuracy(
        self, neighbours: DataFrame, ground_truth: DataFrame
    ) -> float:
        joined = neighbours.join(F.broadcast(ground_truth), ["pool", "item", "place"])
        within_tolerance = f"int(similarity >= true_similarity - {self.slack} - 1e-12)"
        return joined.selectExpr(f"coalesce(avg({within_tolerance}), 1)").first()[0]

    def _signatures(self, weights: np.ndarray, seed: int) -> pa.Array:
        """Compute weighted MinHash signatures, packed as base-``width`` integers.

        Each digit is a position sampled in proportion to its weight. All rows share the same
        random draws.
        """
        n_hashes = int(62 / math.log2(max(self.width, 2)))
        signatures = np.zeros(len(weights), np.int64)
        for draws in np.random.default_rng(seed).exponential(
            size=(n_hashes, self.width)
        ):
            signatures = signatures * self.width + (weights / draws).argmax(axis=1)
        return pa.array(signatures)

    def _blocks(self, batch: pa.RecordBatch) -> Iterator[_UnitVectors]:
        for run in runs(batch["order_no"], batch["pool"]):
            rows = batch[run]
            size = math.ceil(len(rows) / math.ceil(len(rows) / self.block_size))
            for start in range(0, len(rows), size):
                yield self._points(rows[start : start + size])

    def _points(self, batch: pa.RecordBatch) -> _UnitVectors:
        matrix = dense(batch, self.width)
        return _UnitVectors(
            batch["pool"][0].as_py(),
            batch["item"].to_numpy(zero_copy_only=False),
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        )

    def _matches(
        self, queries: _UnitVectors, candidates: _UnitVectors
    ) -> pa.RecordBatch:
        """Select up to ``k + 1`` nearest candidates per query, then drop self-matches."""
        similarities = queries.units @ candidates.units.T
        n_best = min(self.k + 1, len(candidates.items))
        columns = np.argpartition(-similarities, n_best - 1, axis=1)[:, :n_best].ravel()
        rows = np.repeat(np.arange(len(queries.items)), n_best)
        is_other_item = queries.items[rows] != candidates.items[columns]
        rows = rows[is_other_item]
        columns = columns[is_other_item]
        return pa.record_batch(
            {
                "pool": pa.repeat(queries.pool, len(rows)),
                "item": pa.array(queries.items[rows], pa.string()),
                "neighbour": pa.array(candidates.items[columns], pa.string()),
                "similarity": np.minimum(similarities[rows, columns], 1.0),
            }
        )
