"""Analyses of special characters and spelling variants in names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.graph import connected_components, build_single_edit_edges
from panelkit.operators.groups import attach, repartition_for_fanout, total_by
from panelkit.plans.staging import SERIES_KEYS
from panelkit.sources.scratch import eager_checkpoint


def count_special_characters(staged_df: DataFrame) -> DataFrame:
    """Count distinct names containing each character outside A-Z, with the first in sort order."""
    symbols = F.expr(
        "explode(array_distinct(regexp_extract_all(name, '[^A-Z]', 0))) AS symbol"
    )
    name_symbols_df = staged_df.select("name").distinct().select("name", symbols)
    return name_symbols_df.groupBy(F.expr("ascii(symbol) AS code_point"), "symbol").agg(
        F.expr("count(*) AS n_names"), F.expr("min(name) AS first_name")
    )


def group_accent_variants(counts_df: DataFrame) -> DataFrame:
    """Group spellings per sex that differ only in accents, case or leading and trailing spaces."""
    spellings_df = total_by(counts_df, SERIES_KEYS, "births").withColumn(
        "folded_name", normalize_name("name")
    )
    groups_df = spellings_df.groupBy("folded_name", "sex").agg(
        F.expr("count(*) AS n_spellings"),
        F.expr("sum(births) AS births"),
        F.expr("min((-births, name)).name AS main_spelling"),
        F.expr("max(births) / sum(births) AS main_share"),
    )
    return groups_df.filter("n_spellings > 1")


def cluster_spelling_families(counts_df: DataFrame) -> DataFrame:
    """Cluster names into families: the connected components of the single-character edit graph.

    Each family is labeled with its first name in code-point order.
    """
    totals_df = total_by(counts_df, ["name"], "births")
    # The graph needs numeric node IDs. Checkpoint them so recomputation cannot reassign them.
    nodes_df = eager_checkpoint(
        totals_df.withColumn("node", F.monotonically_increasing_id())
    )
    components_df = connected_components(
        build_single_edit_edges(
            repartition_for_fanout(nodes_df, ["node"]), "node", "name"
        )
    )
    members_df = nodes_df.join(components_df, "node", "left").selectExpr(
        "name", "births", "coalesce(root, node) AS root"
    )
    family_stats_df = members_df.groupBy("root").agg(
        F.expr("min(name) AS family"),
        F.expr("count(*) AS family_size"),
        F.expr("sum(births) AS family_births"),
    )
    return attach(members_df, family_stats_df, ["root"]).drop("root")
