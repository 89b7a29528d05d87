"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Documents with identical shingle bags are collapsed into one graph node. MinHash LSH banding puts
similar nodes in the same bucket, and every candidate edge is verified against the full bags.
Buckets are never capped or expanded into all pairs:

1. Each member is compared with its bucket's pivot (the lowest-numbered node). This resolves a
   group of close duplicates of any size in linear time.
2. If the remaining members still span multiple groups, the bucket is searched exhaustively in
   tiles of bounded size. Each tile returns only the spanning edges that connect its similar groups.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.bag_minhash import Bags, band_keys, compute_signatures
from panelkit.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    broadcast_if_small,
    doc_key,
    intermediate_tables,
    select_key_and_text,
    small_batches,
    unique_column_name,
    join_findings,
)
from panelkit.llm.words import lengths_to_bounds, map_texts, mix64, segment_sums
from panelkit.operators.graph import connected_components
from panelkit.operators.groups import attach
from panelkit.sources.scratch import materialize_to_parquet

DIGEST_COLUMNS = ["digest", "second_digest"]

# A tile is a pair of blocks. Each block holds about BLOCK_LOAD shingles, with every member adding
# a fixed overhead of MEMBER_LOAD.
BLOCK_LOAD = 1 << 18
MEMBER_LOAD = 256


def mark_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Add ``class_id`` (the id of the cluster's first-ranked document) and ``is_duplicate``.

    See :func:`find_duplicate_documents` for the clustering rules and ``options``. ``is_duplicate``
    is false for exactly one document per cluster.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        class_id = F.when(finding.isNull(), F.col("doc_id")).otherwise(finding.class_id)
        return {
            "class_id": class_id,
            "is_duplicate": finding.is_duplicate.eqNullSafe(True),
        }

    return join_findings(
        docs,
        broadcast_if_small(find_duplicate_documents(docs, **options)),
        build_columns,
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row for the first-ranked document of each cluster, with its columns unchanged."""
    duplicates = find_duplicate_documents(docs, **options)
    flag_col = unique_column_name(docs, "is_duplicate")
    marked = join_findings(
        docs,
        broadcast_if_small(duplicates),
        lambda finding: {flag_col: finding.is_duplicate},
    )
    deduplicated = marked.where(F.isnull(flag_col))
    if not duplicates.where("NOT is_duplicate").isEmpty():
        deduplicated = deduplicated.union(
            marked.where(~F.col(flag_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(flag_col)


def find_duplicate_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_rows: int = 6,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return the key, ``class_id`` and ``is_duplicate`` of each duplicate or multi-row document.

    Two documents share an edge when the weighted Jaccard similarity of their lowercased shingle
    counts is at least ``threshold``. Clusters are the connected components. With the default
    bands, the false negative rate per edge is 6e-5 at a similarity of 0.8 and 3e-7 at 0.85. There
    are no false positives.

    A text shorter than a shingle is treated as one shingle. Texts without words, including nulls,
    form a single cluster.
    """
    if not 0 < threshold <= 1 or min(shingle_words, n_bands, band_rows, block_load) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and all sizes at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with small_batches(docs.sparkSession), intermediate_tables() as materialize:
        doc = F.struct(
            *(value.alias(name) for name, value in zip(DOC_KEY_COLUMNS, doc_key())),
            "doc_id",
        )
        sketch = _minhash_sketch(shingle_words, n_bands, band_rows).alias("sketch")
        sketches = materialize(
            docs.select(doc.alias("doc"), sketch).select("doc", "sketch.*")
        )
        nodes = materialize(_build_nodes(sketches))
        members = materialize(_find_shared_buckets(nodes, materialize))
        bags = materialize(
            _load_shingle_bags(docs, nodes, members, shingle_words, materialize)
        )

        candidate_pairs = (
            members.where("node != pivot")
            .selectExpr("node AS a", "pivot AS b")
            .distinct()
        )
        edges = materialize(_verify_pairs(candidate_pairs, bags, min_similarity))
        unresolved = _find_unresolved_members(
            members, edges, bags, min_similarity, materialize
        )
        edges = edges.unionByName(
            _find_cross_group_edges(unresolved, bags, min_similarity, block_load)
        )
        return materialize_to_parquet(
            _select_duplicates(sketches, nodes, connected_components(edges))
        )


def _minhash_sketch(width: int, n_bands: int, band_rows: int) -> Column:
    """Compute the 128-bit digest, total weight and LSH buckets of each text's shingle bag."""

    def compute_sketch(texts: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(texts, width)
        elements, bounds = bags.as_sets()
        element_hashes = mix64(elements.view(np.uint64))
        digests = [
            segment_sums(hashes.view(np.int64), bounds)
            for hashes in (element_hashes, mix64(element_hashes))
        ]
        keys = band_keys(compute_signatures(bags, n_bands * band_rows), n_bands)
        buckets = pa.ListArray.from_arrays(n_bands * np.arange(len(bounds)), keys)
        return pa.StructArray.from_arrays(
            [*digests, np.diff(bounds), buckets], [*DIGEST_COLUMNS, "size", "buckets"]
        )

    return map_texts(
        compute_sketch,
        "digest long, second_digest long, size long, buckets array<long>",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct bag, with its ``first`` document, numbered in rank order."""
    first_doc = F.min(F.struct(F.col("doc").alias("first"), "size", "buckets")).alias(
        "own"
    )
    distinct_bags = (
        sketches.groupBy(*DIGEST_COLUMNS)
        .agg(first_doc)
        .select(*DIGEST_COLUMNS, "own.*")
    )
    ranked = distinct_bags.repartitionByRange("first").sortWithinPartitions("first")
    return ranked.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's lowest node as ``pivot``."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    return members.join(
        broadcast_if_small(materialize(buckets.where("n > 1").drop("n"))), "bucket"
    )


def _load_shingle_bags(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    width: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the full shingle ``bag``, encoded as a set, of each node that shares a bucket."""

    def to_shingle_sets(texts: pa.Array) -> pa.Array:
        elements, bounds = Bags.of_shingles(texts, width).as_sets()
        return pa.ListArray.from_arrays(bounds, elements)

    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.*"
    )
    texts = (
        select_key_and_text(docs)
        .join(broadcast_if_small(materialize(candidates)), DOC_KEY_COLUMNS)
        .dropDuplicates(["node"])
    )
    return texts.select("node", map_texts(to_shingle_sets, "array<long>").alias("bag"))


def _meets_threshold(
    overlap_expr: str, size_sum_expr: str, min_similarity: Fraction
) -> Column:
    """Check whether two bags meet the Jaccard threshold, given their overlap and summed sizes."""
    p, q = min_similarity.as_integer_ratio()
    return F.expr(f"({overlap_expr}) * {p + q}L >= ({size_sum_expr}) * {p}L")


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, min_similarity: Fraction
) -> DataFrame:
    pairs_with_bags = pairs.join(bags.toDF("b", "bag_b"), "b").join(
        bags.toDF("a", "bag_a"), "a"
    )
    is_similar = _meets_threshold(
        "size(array_intersect(bag_a, bag_b))",
        "size(bag_a) + size(bag_b)",
        min_similarity,
    )
    return pairs_with_bags.where(is_similar).select("a", "b")


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple groups, and add per-bucket statistics."""
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("min(group) != max(group) AS mixed"),
        F.expr("min(size) AS smallest"),
        F.expr(f"sum(size + {MEMBER_LOAD}) AS load"),
        F.expr(f"sum(IF(settled, 0, size + {MEMBER_LOAD})) AS open_load"),
    )
    return members.join(
        bucket_stats.where("mixed").drop("mixed").hint("rebalance"), "bucket"
    )


def _find_unresolved_members(
    members: DataFrame,
    edges: DataFrame,
    bags: DataFrame,
    min_similarity: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return the bucket members that may still have undiscovered edges.

    Members of the same ``group`` are known to be connected. A member is ``settled`` if it is in
    its pivot's group. Members with too many unique shingles to reach the threshold are pruned,
    which eliminates the very large buckets caused by a shared passage.
    """
    groups = materialize(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
    )
    grouped = members.where("node != pivot").join(groups, "node", "left")
    grouped = grouped.join(
        groups.toDF("pivot", "pivot_group"), "pivot", "left"
    ).selectExpr(
        "bucket",
        "node",
        "size",
        "coalesce(group, node) AS group",
        "coalesce(group, node) = coalesce(pivot_group, pivot) AS settled",
    )
    multi_group_members = materialize(_filter_multi_group_buckets(materialize(grouped)))

    shingles = bags.join(multi_group_members, "node", "left_semi").select(
        "node", F.explode("bag").alias("key")
    )
    shingle_counts = shingles.groupBy("key").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    min_match_size = f"greatest(smallest, size * {min_similarity.numerator} DIV {min_similarity.denominator})"
    can_match = _meets_threshold(
        "size - coalesce(private, 0)", f"size + {min_match_size}", min_similarity
    )
    candidates = (
        multi_group_members.join(unique_counts, "node", "left")
        .where(can_match)
        .select(*grouped.columns)
    )
    return _filter_multi_group_buckets(materialize(candidates))


def _find_cross_group_edges(
    members: DataFrame, bags: DataFrame, min_similarity: Fraction, block_load: int
) -> DataFrame:
    """Find edges between each bucket's groups, skipping block pairs that are both ``settled``."""
    fits_one_tile = f"load <= {2 * block_load}"
    blocks = members.selectExpr(
        "*",
        f"IF({fits_one_tile}, 1, ceil(open_load / {block_load})) AS n_open",
        f"IF({fits_one_tile}, 0, ceil((load - open_load) / {block_load})) AS n_settled",
    ).selectExpr(
        "*",
        "IF(settled AND n_settled > 0, n_open + pmod(xxhash64(node), n_settled),"
        " pmod(xxhash64(node), n_open)) AS block",
    )
    other_blocks = (
        "explode(sequence(0L, n_open - 1 + IF(block < n_open, n_settled, 0))) AS other"
    )
    tiles = blocks.join(bags, "node").selectExpr(
        "bucket", "block", other_blocks, "group", "bag"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            tile["group"].to_numpy(), tile["bag"].combine_chunks(), min_similarity
        )

    tiles = tiles.selectExpr(
        "bucket",
        "least(block, other) AS row",
        "greatest(block, other) AS col",
        "group",
        "bag",
    )
    return tiles.groupBy("bucket", "row", "col").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _find_spanning_edges(
    groups: np.ndarray, bags: pa.ListArray, min_similarity: Fraction
) -> pa.Table:
    """Return a spanning forest of the groups, with the same connectivity as all similar pairs."""
    p, q = min_similarity.as_integer_ratio()
    codes, distinct_shingles = pd.factorize(bags.flatten().to_numpy())
    sizes = bags.value_lengths().to_numpy().astype(np.int64)
    bounds = lengths_to_bounds(sizes)
    groups = groups.copy()
    edges = []
    for member in range(len(groups) - 1):
        remaining = slice(member + 1, len(groups))
        next_offset = bounds[member + 1]
        in_other_group = groups[remaining] != groups[member]
        if not in_other_group.any():
            break
        in_bag = np.zeros(len(distinct_shingles), np.int32)
        in_bag[codes[bounds[member] : next_offset]] = 1
        overlap = np.add.reduceat(
            in_bag[codes[next_offset:]], bounds[remaining] - next_offset, dtype=np.int64
        )
        is_similar = overlap * (p + q) >= (sizes[remaining] + sizes[member]) * p
        for other_group in set(groups[remaining][in_other_group & is_similar].tolist()):
            edges.append((other_group, groups[member]))
            groups[groups == other_group] = groups[member]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _select_duplicates(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    canonical_docs = components.join(
        nodes.selectExpr("node AS root", "first AS head"), "root"
    )
    clusters = nodes.join(canonical_docs, "node", "left").selectExpr(
        *DIGEST_COLUMNS, "coalesce(head, first) AS head"
    )
    clustered_docs = attach(
        sketches.groupBy("doc", *DIGEST_COLUMNS).count(), clusters, DIGEST_COLUMNS
    ).selectExpr(
        "doc.*", "head.doc_id AS class_id", "NOT doc <=> head AS is_duplicate", "count"
    )
    return clustered_docs.where("is_duplicate OR count > 1").drop("doc_id", "count")
