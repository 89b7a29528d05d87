"""Match URL captures against the blocklists and allowlists in effect at fetch time.

A pattern is a domain with an optional path: ``example.org/a`` matches ``www.example.org/a/b``, but
neither ``example.org/ab`` nor ``myexample.org/a``. Scheme, user, port, query and fragment are
ignored, and hosts are case-insensitive. Only Spark's built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import intermediate_tables, unique_column_name
from panelkit.operators.ordering import with_next
from panelkit.sources.scratch import materialize_to_parquet

# Captures the host and path of a URL. The scheme is optional.
URL_PARTS_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def _host_labels(url: Column) -> Column:
    """Extract the host labels, starting with the top-level domain."""
    host = F.lower(F.regexp_extract(url, URL_PARTS_PATTERN, 1))
    return F.reverse(F.array_remove(F.array_remove(F.split(host, r"\."), ""), "*"))


def _path_segments(url: Column) -> Column:
    path = F.rtrim(F.regexp_extract(url, URL_PARTS_PATTERN, 2))
    return F.array_remove(F.split(F.coalesce(F.try_url_decode(path), path), "/"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(F.reverse(labels), "."), segments)


def validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert timestamped list entries to validity intervals.

    An entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``),
    ``listed_at`` and optionally ``expires_at``. It is active over ``[valid_from, valid_to)``, where
    ``valid_to`` is the earlier of its expiry and the list's next entry for the pattern, or null if
    the interval is open-ended.

    Entries without a host, a timestamp or a valid action are ignored. A null list name is treated
    as a separate list. Timestamp ties are broken by action (block, then allow, then remove) and
    then by latest expiry.
    """
    has_expiry = "expires_at" in map(str.lower, entries_df.columns)
    expiry = (
        F.col("expires_at") if has_expiry else F.when(F.lit(False), F.col("listed_at"))
    )
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    priority = F.expr(
        "array_position(array('remove', 'allow', 'block'), lower(action))"
    )
    action = F.lower("action").alias("action")
    ranked_entry = F.struct(priority, expiry.isNull(), expiry.alias("expiry"), action)
    valid_df = entries_df.filter(
        (priority > 0) & (F.size(labels) > 0) & F.isnotnull("listed_at")
    )
    events_df = valid_df.groupBy(
        "list_name",
        _build_url_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("n_labels"),
        F.size(segments).alias("n_segments"),
        "listed_at",
    ).agg(F.max(ranked_entry).alias("ruling"))
    intervals_df = with_next(
        events_df, ["list_name", "pattern"], ["listed_at"], "listed_at"
    ).selectExpr(
        "list_name",
        "pattern",
        "n_labels",
        "n_segments",
        "ruling.action",
        "listed_at AS valid_from",
        "least(ruling.expiry, next_listed_at) AS valid_to",
    )
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def mark_blocked_captures(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Flag whether each ``url`` was ``blocked`` as of ``fetched_at`` and add the deciding entry.

    The ``n_active`` entries matching the URL at that time are ranked by longest domain, longest
    path, block over allow, and finally list name descending. The top entry is returned in
    ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    Captures with no matching entry, no host or no timestamp are not blocked and have null entry
    columns. All input rows are preserved, including duplicates.
    """
    with intermediate_tables() as materialize:
        intervals_df = materialize(intervals_df)
        # Truncate URLs to the maximum pattern depth, since deeper parts cannot affect a match.
        max_depths = intervals_df.agg(F.max("n_labels"), F.max("n_segments")).first()
        visit_key = F.struct(
            F.slice(_host_labels(F.col("url")), 1, max_depths[0] or 0).alias("labels"),
            F.slice(_path_segments(F.col("url")), 1, max_depths[1] or 0).alias(
                "segments"
            ),
            F.col("fetched_at").alias("at"),
        )
        visits_df = captures_df.select(visit_key.alias("visit")).distinct()
        candidates_df = materialize(
            _explode_candidate_patterns(visits_df.filter("size(visit.labels) > 0"))
        )
        matches_df = materialize_to_parquet(_join_as_of(candidates_df, intervals_df))

    match_col = unique_column_name(captures_df, "found")
    match = F.col(match_col)
    joined_df = captures_df.join(
        matches_df.select(F.struct("*").alias(match_col)),
        visit_key == match.visit,
        "left",
    )
    entry_fields = ("list_name", "pattern", "action", "valid_from", "valid_to")
    columns = {
        "blocked": match.entry.action.eqNullSafe("block"),
        "n_active": F.zeroifnull(match.n_active),
    }
    return joined_df.withColumns(
        columns | {field: match.entry[field] for field in entry_fields}
    ).drop(match_col)


def _explode_candidate_patterns(visits_df: DataFrame) -> DataFrame:
    """Explode each visit into one row per pattern that could match it, with the visit date."""
    domains_df = visits_df.selectExpr(
        "visit", "explode(sequence(1, size(visit.labels))) AS i"
    )
    paths_df = domains_df.selectExpr(
        "*", "explode(sequence(0, size(visit.segments))) AS j"
    )
    pattern = _build_url_pattern(
        F.expr("slice(visit.labels, 1, i)"), F.expr("slice(visit.segments, 1, j)")
    )
    return paths_df.select(
        "visit", pattern.alias("pattern"), F.to_date("visit.at").alias("day")
    )


def _join_as_of(candidates_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join visits to the intervals active at visit time, using an as-of join bucketed by day.

    Intervals are joined first to the days on which their pattern was visited, then to individual
    visits. This avoids a visits-by-entries join explosion for hot hosts with long histories.
    """

    def build_overlap_predicate(start: str, end: str) -> str:
        return f"valid_from <= {end} AND (valid_to IS NULL OR valid_to > {start})"

    days_df = candidates_df.groupBy("pattern", "day").agg(
        F.min("visit.at").alias("first"), F.max("visit.at").alias("last")
    )
    daily_df = days_df.join(intervals_df, "pattern").filter(
        build_overlap_predicate("first", "last")
    )
    active_df = candidates_df.join(daily_df, ["pattern", "day"]).filter(
        build_overlap_predicate("visit.at", "visit.at")
    )
    precedence = ["n_labels", "n_segments", "action", "list_name"]
    top_entry = F.max(F.struct(*precedence, "pattern", "valid_from", "valid_to"))
    return active_df.groupBy("visit").agg(
        F.count("*").alias("n_active"), top_entry.alias("entry")
    )
