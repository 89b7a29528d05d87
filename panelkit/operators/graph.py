"""Edge construction for strings at edit distance 1, and connected components."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.groups import attach
from panelkit.sources.scratch import briefly_measured, materialize_to_parquet


def build_single_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges ``(a, b)`` with the connectivity of the single-edit graph on distinct strings.

    Two strings are one insertion, deletion or substitution apart if and only if they share a
    pattern: the prefix and suffix around a wildcard matching zero or one character. Strings that
    share a pattern are connected in a star rather than pairwise. They differ in only one
    character, so the alphabet size bounds each group. Patterns are hashed to 128 bits to keep the
    shuffle small for long strings.
    """
    gaps = df.selectExpr(
        f"`{node_col}` AS a",
        f"`{text_col}` AS text",
        f"explode(sequence(0, 2 * length(`{text_col}`))) AS gap",
    )
    affixes = gaps.selectExpr(
        "a",
        "left(text, int(gap DIV 2)) AS head",
        "substr(text, int((gap + 3) DIV 2)) AS tail",
    )
    patterns = affixes.selectExpr(
        "a", "xxhash64(1, head, tail) AS x", "xxhash64(2, head, tail) AS y"
    )
    min_node = F.min("a").over(Window.partitionBy("x", "y"))
    return patterns.select("a", min_node.alias("b")).filter("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the edges ``(a, b)``.

    A component's root is its smallest node. Alternates the large-star and small-star steps of
    Kiveris et al. (SoCC 2014), so a long chain takes roughly logarithmically many iterations and
    the edge count never grows. Edges of high-degree nodes are partially aggregated before each
    shuffle, and the joins allow Spark to split skewed partitions.
    """
    parent_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    with ExitStack() as stack:
        parent_edges = stack.enter_context(briefly_measured(parent_edges.distinct()))
        while not _is_star_forest(parent_edges):
            # Delete each iteration's scratch files as soon as the next iteration is written.
            with stack.pop_all():
                parent_edges = stack.enter_context(
                    briefly_measured(_small_star(_large_star(parent_edges)))
                )
        return materialize_to_parquet(parent_edges.withColumnRenamed("parent", "root"))


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = attach(edges, grandparents, ["parent"])
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    joined = attach(edges, _smallest_parents(edges), ["node"])
    child_sql = "IF(parent = smallest, node, parent) AS node"
    return joined.selectExpr(child_sql, "smallest AS parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_child) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
