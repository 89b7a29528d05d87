"""Near-duplicate line removal using an exact set-similarity join.

Each line's words are sorted by ascending frequency. Two similar sets must then share a word near
the start of both (prefix filter), have enough words remaining after it (positional filter), and be
of similar size (length filter); see Xiao et al., WWW 2008. Two parity bitmaps give a lower bound on
the number of differing words (Sandes et al., 2020). None of the filters has false negatives.

One earlier match is enough to remove a line, which avoids enumerating all pairs in a cluster of
near-duplicates: each line is first compared with the earliest line for each of its prefix words,
and only unmatched lines are compared with the rest. Only Spark's built-in functions are used.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    broadcast_if_small,
    intermediate_tables,
    select_key_and_text,
    tuned,
    join_findings,
)
from panelkit.sources.scratch import materialize_to_parquet

LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]

# Words are counted in a fixed-size hash table. Collisions affect performance, not correctness.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS

# Adjacent slots are aggregated in one row so that the table fits in the CPU cache.
ROW_BITS = 2

# A token is a word's hash with the high bits replaced by its slot's frequency class.
CLASS_BITS = 8

# Number of bitmap tokens unrolled for codegen, and the chunk size. Short lines skip later chunks.
UNROLLED, RUN = 64, 8

# Approximate maximum number of prefix entries in a task's hash table.
TASK_ENTRIES = 500_000

# Unless this is disabled, Spark reshuffles inputs partitioned on only a subset of the join keys.
CO_PARTITION_CONF_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


class TokenOrder(NamedTuple):
    """The global token ordering by frequency, with two cutoffs.

    ``masks`` holds a single array of per-slot XOR masks that convert word hashes to tokens. About
    half of a line's tokens are at or above ``first_common``. Tokens at or above ``first_crowded``
    are hot keys that could overload a task. The empty word has the frequency class of
    ``first_common``, so it acts as a sentinel between a sorted line's rare and common tokens.
    """

    masks: DataFrame
    first_common: int
    first_crowded: int


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines from ``text`` whose similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n``, and words on spaces, tabs and carriage returns; case and punctuation
    are significant. Lines are compared by the Jaccard similarity of their word sets. A line is
    earlier if its document ranks first or it appears earlier in the same document, even if it is
    itself removed.

    Adds ``removed_lines``, the original zero-based numbers of the removed lines, and
    ``n_removed_lines``. Blank lines are kept. Null text stays null, and text with every line
    removed becomes empty.
    """
    duplicates = find_near_duplicate_lines(docs, threshold)
    per_doc = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("line_no")).alias("numbers")
    )

    def drop_lines(findings: Column) -> dict[str, Column]:
        lines = F.split("text", "\n")
        removed_indices = F.coalesce(findings.numbers, F.array().cast("array<int>"))
        # The outer transform binds the split text to a variable so that it is split only once.
        remaining_lines = F.transform(
            F.array(lines),
            lambda doc_lines: F.transform(
                F.array_except(
                    F.sequence(F.lit(0), F.size(doc_lines) - 1), removed_indices
                ),
                lambda i: doc_lines[i],
            ),
        )
        deduplicated_text = F.array_join(remaining_lines[0], "\n")
        return {
            "text": F.when(findings.isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": removed_indices,
            "n_removed_lines": F.size(removed_indices),
        }

    return join_findings(
        docs, broadcast_if_small(per_doc, duplicates.count()), drop_lines
    )


def find_near_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the document key and ``line_no`` of every line that is similar to an earlier line."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_key_and_text(docs)
    with intermediate_tables() as materialize:
        with _persist_hashed_lines(texts) as hashed_lines:
            token_order = _build_token_order(hashed_lines, materialize)
            lines = materialize(_signatures(hashed_lines, token_order, min_jaccard))
        exact_duplicates, unique_lines = _split_exact_duplicates(lines, materialize)
        n_entries = (
            lines.selectExpr(f"sum({_prefix_length(min_jaccard)})").first()[0] or 0
        )
        entries = _filter_candidate_entries(
            _prefix_entries(unique_lines),
            n_entries,
            token_order,
            min_jaccard,
            materialize,
        )
        word_sets = materialize(_load_word_sets(texts, lines, entries, materialize))

        line_keys = word_sets.select("line", F.struct(*LINE_KEY_COLUMNS).alias("place"))
        entries = materialize(entries.join(broadcast_if_small(line_keys), "line"))
        first_entry = F.min(
            F.struct("place", "line", "size", "rest", "rare_bits", "common_bits")
        )
        first_entries = (
            entries.groupBy("token")
            .agg(first_entry.alias("head"))
            .select("token", "head.*")
        )
        initial_matches = materialize(
            _matches(
                entries,
                broadcast_if_small(materialize(first_entries)),
                word_sets,
                min_jaccard,
                materialize,
            )
        )
        unmatched = entries.join(
            broadcast_if_small(initial_matches.select("line")), "line", "left_anti"
        )
        near_duplicates = initial_matches.unionByName(
            _matches(unmatched, entries, word_sets, min_jaccard, materialize)
        )
        return materialize_to_parquet(
            exact_duplicates.unionByName(near_duplicates.select(*LINE_KEY_COLUMNS))
        )


def _words() -> Column:
    """Split ``text`` into words, including at least one empty word. A regex would be slower."""
    text, space = F.col("text"), F.lit(" ")
    normalized = F.replace(F.replace(text, F.lit("\t"), space), F.lit("\r"), space)
    # Checking for a character is much faster than a no-op replace.
    needs_normalizing = text.contains("\t") | text.contains("\r")
    return F.split(
        F.concat(F.when(needs_normalizing, normalized).otherwise(text), space), " "
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_slot(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - SLOT_BITS)


def _distinct_word_hashes() -> Column:
    """Return the distinct hashes of a line's words, including the empty word."""
    return F.array_distinct(F.transform(_words(), lambda word: F.xxhash64(word)))


@contextmanager
def _persist_hashed_lines(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield the word ``hashes`` of each non-blank line, persisted to executor disk until exit.

    Reading them back is much cheaper than tokenizing again, but they are as large as the texts.
    """
    lines = texts.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    hashed_lines = lines.select(
        *LINE_KEY_COLUMNS, _distinct_word_hashes().alias("hashes")
    ).persist(StorageLevel.DISK_ONLY)
    try:
        yield hashed_lines.filter("size(hashes) > 1")
    finally:
        hashed_lines.unpersist(blocking=True)


def _slot_counts(hashed_lines: DataFrame) -> DataFrame:
    """Return the ``id`` and word hash ``count`` of each non-empty slot."""
    slots = hashed_lines.select(F.explode("hashes").alias("own")).select(
        _hash_slot(F.col("own")).alias("id")
    )
    width = 1 << ROW_BITS
    counts = F.array(
        *(F.count_if(F.expr(f"id & {width - 1} = {offset}")) for offset in range(width))
    )
    rows = slots.groupBy(F.shiftright("id", ROW_BITS).alias("row")).agg(
        counts.alias("counts")
    )
    cells = rows.select("row", F.posexplode("counts").alias("at", "count"))
    return cells.filter("count > 0").selectExpr(f"row * {width} + at AS id", "count")


def _build_token_order(
    hashed_lines: DataFrame, materialize: Materializer
) -> TokenOrder:
    """Order words by how many lines contain them. Each frequency class spans a factor of sqrt(2)."""
    spark = hashed_lines.sparkSession
    low_bits = 64 - CLASS_BITS
    counts = materialize(
        _slot_counts(hashed_lines).withColumn(
            "class", F.expr("bigint(2 * log2(count))")
        )
    )

    class_counts = sorted(counts.groupBy("class").sum("count").collect())
    cumulative = [0, *accumulate(n_words for _, n_words in class_counts)]
    rare_classes = [
        class_id
        for (class_id, _), n_rarer in zip(class_counts, cumulative)
        if n_rarer <= 0.4 * cumulative[-1]
    ]
    common_class = max(rare_classes, default=0)
    skew_threshold = min(
        cumulative[-1] / (10 * _get_shuffle_partitions(spark)), TASK_ENTRIES
    )
    hot_class = int(2 * math.log2(max(skew_threshold, 1000)))

    is_sentinel = F.col("id") == _hash_slot(F.xxhash64(F.lit("")))
    slot_class = F.when(is_sentinel, common_class).otherwise(F.zeroifnull("class"))
    all_slots = (
        spark.range(SLOTS).join(counts, "id", "left").withColumn("class", slot_class)
    )
    mask = f"class ^ shiftright(id, {SLOT_BITS - CLASS_BITS})"
    packed = (
        f"sort_array(collect_list(shiftleft(id, {CLASS_BITS}) + ({mask}))) AS packed"
    )
    # Parquet loses the masks' non-nullability. Restoring it here avoids a null check per word.
    unpacked = f"transform(packed, own -> shiftleft(coalesce(own, 0), {low_bits}))"
    masks = materialize(all_slots.selectExpr(packed)).selectExpr(unpacked)
    return TokenOrder(masks, common_class << low_bits, hot_class << low_bits)


def _with_tokens(hashed_lines: DataFrame, token_order: TokenOrder) -> DataFrame:
    """Convert each line's distinct word hashes, including the sentinel, to sorted ``tokens``.

    Spark interprets lambdas, so each operation in one costs about as much as hashing the word.
    """

    def to_token(word_hash: Column) -> Column:
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(
            F.col("masks")[_hash_slot(word_hash)].bitwiseXOR(word_hash), F.lit(0)
        )

    # A lambda cannot contain a subquery, but Spark inlines one from a column that is used once.
    with_masks = hashed_lines.withColumn("masks", token_order.masks.scalar())
    tokens = F.sort_array(F.transform("hashes", to_token)).alias("tokens")
    return with_masks.select(
        *LINE_KEY_COLUMNS, (F.size("hashes") - 1).alias("size"), tokens
    )


def _prefix_extension(size: str) -> str:
    """Return SQL for the number of extra prefix tokens, each requiring one more shared token.

    Long lines share a rare word or two by chance and saturate the bitmaps (Wang et al., 2012).
    """
    return f"shiftright({size}, 6)"


def _min_overlap(size: str, min_jaccard: Fraction) -> str:
    return f"(({size} * {min_jaccard.numerator}L + {min_jaccard.denominator - 1}) DIV {min_jaccard.denominator})"


def _prefix_length(min_jaccard: Fraction) -> str:
    overlap = _min_overlap("size", min_jaccard)
    return f"int(size - {overlap} + 1 + {_prefix_extension(overlap)})"


def _parity_bitmap(tokens: str) -> str:
    """Return SQL for a bitmap in which each token flips one bit.

    Only tokens beyond the first :data:`UNROLLED` are processed by a lambda.
    """

    def token_bit(token: str) -> str:
        # shiftleft uses only the low six bits of the shift distance.
        return f"shiftleft(1L, hash({token}))"

    def xor_chunk(start: int) -> str:
        return " ^ ".join(
            token_bit(f"get({tokens}, {i})") for i in range(start, start + RUN)
        )

    size = f"size({tokens})"
    later_chunks = (
        f"IF({size} > {start}, {xor_chunk(start)}, 0)"
        for start in range(RUN, UNROLLED, RUN)
    )
    tail = f"aggregate(slice({tokens}, {UNROLLED + 1}, {size}), 0L, (bits, t) -> bits ^ {token_bit('t')})"
    # Out-of-bounds reads return nulls, whose flips cancel in pairs. Correct for an odd count.
    null_correction = f"IF({size} % 2 = 1, {token_bit('NULL')}, 0)"
    return " ^ ".join(
        [
            xor_chunk(0),
            *later_chunks,
            f"IF({size} > {UNROLLED}, {tail}, {null_correction})",
        ]
    )


def _signatures(
    hashed_lines: DataFrame, token_order: TokenOrder, min_jaccard: Fraction
) -> DataFrame:
    """Compute each line's size, prefix and parity bitmaps, and a 128-bit digest of its word set."""
    sentinel = f"{token_order.first_common}L | (xxhash64('') & shiftrightunsigned(-1L, {CLASS_BITS}))"
    sentinel_position = F.expr(f"int(array_position(tokens, {sentinel}))")
    tokenized = _with_tokens(hashed_lines, token_order).withColumn(
        "divide", sentinel_position
    )
    length = _prefix_length(min_jaccard)
    return tokenized.selectExpr(
        *LINE_KEY_COLUMNS,
        "size",
        "monotonically_increasing_id() AS line",
        "xxhash64(tokens) AS digest",
        "xxhash64(1, tokens) AS second_digest",
        f"slice(array_remove(slice(tokens, 1, {length} + 1), {sentinel}), 1, {length}) AS prefix",
        f"{_parity_bitmap('slice(tokens, 1, divide - 1)')} AS rare_bits",
        f"{_parity_bitmap('slice(tokens, divide + 1, size)')} AS common_bits",
    )


def _split_exact_duplicates(
    lines: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of lines that repeat an earlier word set, and the first line of each set."""
    digest_cols = ["digest", "second_digest"]
    # A numeric min needs no sort, so only lines from each set's first documents get sorted.
    set_stats = lines.groupBy(*digest_cols).agg(
        F.min("doc_rank").alias("doc_rank"), F.count("*").alias("n")
    )
    repeated_sets = materialize(set_stats.filter("n > 1").drop("n"))
    n_repeated = repeated_sets.count()
    first_doc_lines = lines.join(
        broadcast_if_small(repeated_sets, n_repeated),
        repeated_sets.columns,
        "left_semi",
    )
    first_line = F.min(
        F.struct(F.struct(*LINE_KEY_COLUMNS).alias("place"), "line")
    ).alias("first")
    first_occurrences = materialize(
        first_doc_lines.groupBy(*digest_cols).agg(first_line)
    )
    joined = lines.join(
        broadcast_if_small(first_occurrences, n_repeated), digest_cols, "left"
    )
    duplicates = joined.filter(
        F.struct(*LINE_KEY_COLUMNS) != F.col("first.place")
    ).select(*LINE_KEY_COLUMNS)
    return duplicates, joined.filter("first IS NULL OR first.line = line")


def _prefix_entries(lines: DataFrame) -> DataFrame:
    """Explode prefixes to one row per ``token``. ``rest`` counts the line's tokens from it onward."""
    passthrough_cols = ["line", "size", "rare_bits", "common_bits"]
    entries = lines.select(
        *passthrough_cols, F.posexplode("prefix").alias("position", "token")
    )
    return entries.selectExpr(*passthrough_cols, "token", "size - position AS rest")


def _passes_candidate_filters(min_jaccard: Fraction) -> Column:
    """Check that entries ``a`` and ``b`` pass the prefix, bitmap, length and positional filters."""
    p = f"{min_jaccard.numerator}L"
    q = f"{min_jaccard.denominator}L"
    hamming_distance = "bit_count(a.rare_bits ^ b.rare_bits) + bit_count(a.common_bits ^ b.common_bits)"
    extension = _prefix_extension(_min_overlap("least(a.size, b.size)", min_jaccard))
    return F.expr(f"""a.token = b.token
        AND ({hamming_distance}) * ({q} + {p}) <= (a.size + b.size) * ({q} - {p})
        AND least(a.size, b.size) * {q} >= greatest(a.size, b.size) * {p}
        AND (least(a.rest, b.rest) + {extension}) * ({q} + {p}) >= (a.size + b.size) * {p}
        AND a.line != b.line""")


def _size_band(size: str) -> str:
    """Return SQL that buckets sizes into widening bands. A logarithm would be slower."""
    return f"int(4 * sqrt(sqrt({size})))"


def _candidate_size_bands(min_jaccard: Fraction) -> Column:
    """Return the size bands that an entry can match under the length and positional filters."""
    p, q = min_jaccard.as_integer_ratio()
    min_size = _min_overlap("size", min_jaccard)
    positional_bound = (
        f"(rest + {_prefix_extension(min_size)}) * {p + q}L DIV {p} - size"
    )
    max_size = f"greatest(least(size * {q}L DIV {p}, {positional_bound}), {min_size})"
    return F.expr(f"sequence({_size_band(min_size)}, {_size_band(max_size)}, 1)")


def _filter_candidate_entries(
    entries: DataFrame,
    n_entries: int,
    token_order: TokenOrder,
    min_jaccard: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return the entries that may match another, using semi joins that stop at the first match.

    An entry late in its prefix can only match a shorter line, so two late entries never match. As
    they hold the most frequent tokens, only early entries are indexed. The few late entries with a
    match are then joined back to find the early entries that have no other match. Early entries
    are looked up by token and size band, so lines of very different sizes are never compared.

    Spark cannot split skewed partitions on both sides of a semi join, so an entry with a hot token
    is keyed by its line instead, matches itself and bypasses the filters. The result may contain
    duplicate entries.
    """
    p, q = min_jaccard.as_integer_ratio()
    extension = _prefix_extension(_min_overlap("size", min_jaccard))
    is_hot = f"token >= {token_order.first_crowded}L"
    is_early = F.expr(f"(rest + {extension}) * {p + q}L >= size * {2 * p}L OR {is_hot}")

    # A match differs in at most `slack` words, which prunes most pairs with a single check.
    slack = F.expr(f"size * {q - p}L DIV {p} AS slack")
    within_slack = F.expr("bit_count(a.rare_bits ^ b.rare_bits) <= a.slack")
    same_key = F.expr("a.key = b.key AND a.band = b.band")
    join_condition = (
        same_key
        & within_slack
        & (F.expr(f"a.{is_hot}") | _passes_candidate_filters(min_jaccard))
    )

    spark = entries.sparkSession
    n_partitions = max(
        _get_shuffle_partitions(spark), math.ceil(n_entries / TASK_ENTRIES)
    )
    partition_key = F.expr(f"hash(IF({is_hot}, ~line, token))")
    # The generator blocks pushdown, so both sides of the join reuse the same shuffle.
    generated_cols = F.inline(F.array(F.struct(is_early.alias("early"), slack)))
    partitioned = entries.repartition(n_partitions, partition_key).select(
        "*", partition_key.alias("key"), generated_cols
    )
    entry_band = F.array(F.expr(_size_band("size")))
    probe_bands = F.when(F.expr(is_hot), entry_band).otherwise(
        _candidate_size_bands(min_jaccard)
    )
    probes = partitioned.select("*", F.explode(probe_bands).alias("band"))
    # Sorting makes entries with the same key and band contiguous in memory.
    sorted_entries = partitioned.filter("early").sortWithinPartitions(
        F.expr("shiftleft(bigint(key), 32) + size")
    )
    index = sorted_entries.select("*", F.explode(entry_band).alias("band"))
    matched_probes = probes.alias("a").join(
        index.alias("b").hint("shuffle_hash"), join_condition, "left_semi"
    )
    with tuned(spark, CO_PARTITION_CONF_KEY, False):
        candidates = materialize(matched_probes.select(entries.columns))

    late_candidates = broadcast_if_small(candidates.filter(~is_early)).alias("b")
    early_candidates = (
        entries.filter(is_early)
        .alias("a")
        .join(late_candidates, _passes_candidate_filters(min_jaccard), "left_semi")
    )
    return candidates.union(materialize(early_candidates))


def _load_word_sets(
    texts: DataFrame, lines: DataFrame, entries: DataFrame, materialize: Materializer
) -> DataFrame:
    """Rebuild the full word sets of the lines in ``entries`` from their source documents."""
    candidate_ids = broadcast_if_small(materialize(entries.select("line").distinct()))
    line_keys = materialize(
        lines.join(candidate_ids, "line", "left_semi").select(*LINE_KEY_COLUMNS, "line")
    )
    per_doc = line_keys.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("collect_list((line_no, line)) AS wanted")
    )
    candidate_docs = texts.join(
        broadcast_if_small(per_doc, line_keys.count()), DOC_KEY_COLUMNS
    )
    extract_lines = (
        "own -> transform(wanted, w -> (w.line_no, w.line, own[w.line_no] AS text))"
    )
    candidate_lines = candidate_docs.selectExpr(
        *DOC_KEY_COLUMNS,
        f"inline(transform(array(split(text, '\\n')), {extract_lines})[0])",
    )
    hashes = F.array_remove(_distinct_word_hashes(), F.xxhash64(F.lit(""))).alias(
        "hashes"
    )
    return candidate_lines.distinct().select(*LINE_KEY_COLUMNS, "line", hashes)


def _matches(
    probes: DataFrame,
    index: DataFrame,
    word_sets: DataFrame,
    min_jaccard: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return the lines in ``probes`` that are verified to match an earlier line in ``index``."""
    join_condition = _passes_candidate_filters(min_jaccard) & F.expr(
        "b.place < a.place"
    )
    extension = _prefix_extension(_min_overlap("least(a.size, b.size)", min_jaccard))
    shared_tokens = probes.alias("a").join(index.alias("b"), join_condition)
    shared_tokens = shared_tokens.selectExpr(
        "a.line", "b.line AS other", f"{extension} AS spare"
    )
    pairs = materialize(
        shared_tokens.groupBy("line", "other", "spare").count().filter("count > spare")
    )
    other_sets = word_sets.selectExpr("line AS other", "hashes AS other_hashes")
    probe_sets = word_sets.join(
        broadcast_if_small(pairs.select("line")), "line", "left_semi"
    )
    is_similar = F.expr(
        f"size(array_intersect(hashes, other_hashes)) * {min_jaccard.numerator + min_jaccard.denominator}L"
        f" >= (size(hashes) + size(other_hashes)) * {min_jaccard.numerator}L"
    )
    verified = (
        other_sets.join(broadcast_if_small(pairs), "other")
        .join(probe_sets, "line")
        .filter(is_similar)
    )
    # Grouping by a key other than the join key lets Spark split a skewed line's pairs across tasks.
    return verified.groupBy(*LINE_KEY_COLUMNS).agg(F.min("line").alias("line"))
