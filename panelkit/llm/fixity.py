"""Audit two replicas of a web archive using Merkle trees.

From the leaves up, the levels are records, 256 KiB ranges, 64 MiB ranges, files, two levels of file
buckets, and the root. Nodes are keyed by ``file`` and ``offset``. A range uses its index as the
offset; a bucket has an empty file name and an offset derived from the file name hash. The two trees
therefore have the same shape wherever the replicas match, and fan-out stays low.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.frames import broadcast_if_small, intermediate_tables
from panelkit.llm.warc import read_records
from panelkit.operators.groups import union_all
from panelkit.session import run_concurrently
from panelkit.sources.scratch import materialize_to_parquet

NODE_KEY_COLUMNS = ["file", "offset"]

# SQL expressions for the parent node's (file, offset), one pair per level from the leaves up.
PARENT_KEY_EXPRS = [
    ("file", "shiftright(offset, 18)"),
    ("file", "shiftright(offset, 8)"),
    ("file", "0L"),
    ("''", "shiftrightunsigned(xxhash64(file), 44)"),
    ("''", "shiftright(offset, 10)"),
    ("''", "0L"),
]
ROOT_LEVEL = len(PARENT_KEY_EXPRS)


def _parent_key(level: int) -> list[Column]:
    return [
        F.expr(expr).alias(f"parent_{name}")
        for name, expr in zip(NODE_KEY_COLUMNS, PARENT_KEY_EXPRS[level])
    ]


def build_merkle_tree(records_df: DataFrame) -> DataFrame:
    """Return all Merkle nodes, with ``level`` and ``digest``, for :func:`read_records` output.

    Records are level 0, and duplicates count once. A parent's digest is the SHA-256 of its
    children's sorted keys and digests. Store the tree partitioned by level for later audits.
    """
    levels = [materialize_to_parquet(records_df)]
    for level in range(ROOT_LEVEL):
        children = F.sort_array(F.collect_set(F.struct(*NODE_KEY_COLUMNS, "digest")))
        parents_df = (
            levels[-1]
            .groupBy(*_parent_key(level))
            .agg(F.unhex(F.sha2(F.to_json(children), 256)))
        )
        levels.append(
            materialize_to_parquet(parents_df.toDF(*NODE_KEY_COLUMNS, "digest"))
        )
    leaf_only_fields = [
        field for field in records_df.schema if field.name not in levels[-1].columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in leaf_only_fields
    }
    return union_all(
        nodes_df.withColumns({**(null_columns if level else {}), "level": F.lit(level)})
        for level, nodes_df in enumerate(levels)
    )


def compare_trees(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row per ``file`` and ``offset`` where the two trees' records differ.

    Traverses top-down, visiting only the children of mismatched nodes. The ``finding`` is:

    * ``missing``: the left record is absent from the right file,
    * ``extra``: the right record is absent from the left file,
    * ``altered``: both of the above,
    * ``moved``: neither; only the offset differs, for example after a lost record.

    ``damaged_replica`` is ``left``, ``right`` or ``both`` if a record fails its integrity checks,
    and null otherwise. Identical trees, including two empty trees, produce no rows.
    """
    with intermediate_tables() as materialize:
        diff_df = None
        for level in range(ROOT_LEVEL, -1, -1):
            sides = [
                _get_child_nodes(
                    tree_df.filter(F.col("level") == level), level, diff_df
                ).select(
                    *NODE_KEY_COLUMNS,
                    F.struct("digest", "length", "target_uri", "intact").alias(side),
                )
                for side, tree_df in (("l", left_df), ("r", right_df))
            ]
            joined_df = (
                sides[0].distinct().join(sides[1].distinct(), NODE_KEY_COLUMNS, "full")
            )
            diff_df = materialize(joined_df.filter("NOT l.digest <=> r.digest"))
            if diff_df.isEmpty():
                break
        return materialize_to_parquet(_classify_differences(diff_df))


def _get_child_nodes(
    nodes_df: DataFrame, level: int, parents_df: DataFrame | None
) -> DataFrame:
    if parents_df is None:
        return nodes_df
    join_keys = [f"parent_{name}" for name in NODE_KEY_COLUMNS]
    parent_keys_df = broadcast_if_small(
        parents_df.select(*NODE_KEY_COLUMNS).toDF(*join_keys)
    )
    keyed_nodes_df = nodes_df.select(
        *NODE_KEY_COLUMNS,
        "digest",
        "length",
        "target_uri",
        "intact",
        *_parent_key(level),
    )
    return keyed_nodes_df.join(parent_keys_df, join_keys, "left_semi")


def _classify_differences(diff_df: DataFrame) -> DataFrame:
    flagged_df = diff_df
    for this_side, other_side in ("lr", "rl"):
        other_digests_df = diff_df.selectExpr(
            "file", f"{other_side}.digest", f"true AS {this_side}_elsewhere"
        )
        flagged_df = flagged_df.withColumn("digest", F.col(this_side).digest)
        flagged_df = flagged_df.join(
            other_digests_df.distinct(), ["file", "digest"], "left"
        )
    is_missing, is_extra = (
        f"({side} IS NOT NULL AND {side}_elsewhere IS NULL)" for side in "lr"
    )
    return flagged_df.selectExpr(
        *NODE_KEY_COLUMNS,
        f"CASE WHEN {is_missing} AND {is_extra} THEN 'altered' WHEN {is_missing} THEN 'missing'"
        f" WHEN {is_extra} THEN 'extra' ELSE 'moved' END AS finding",
        f"IF({is_extra} AND NOT {is_missing}, r.target_uri, coalesce(l.target_uri, r.target_uri))"
        " AS target_uri",
        "CASE WHEN NOT l.intact AND NOT r.intact THEN 'both' WHEN NOT l.intact THEN 'left'"
        " WHEN NOT r.intact THEN 'right' END AS damaged_replica",
        "l.length AS left_length",
        "r.length AS right_length",
        "lower(hex(l.digest)) AS left_sha256",
        "lower(hex(r.digest)) AS right_sha256",
    )


def audit_replicas(
    spark: SparkSession, left_folder: str, right_folder: str
) -> DataFrame:
    """Hash the WARC files in two folders and return the record-level differences."""
    build_tasks = [
        lambda folder=folder: build_merkle_tree(read_records(spark, folder))
        for folder in (left_folder, right_folder)
    ]
    return compare_trees(*run_concurrently(spark, build_tasks))
