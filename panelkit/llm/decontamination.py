"""Detect benchmark items in documents, even when their numbers, names and units have changed.

Items and documents are split into token windows, both verbatim and as templates, and joined on the
window hash. Matches at the same offset form an alignment, which is valid only if its slot bindings
are consistent: "Ann gives Bob 3 pears, and Ann leaves" matches "Eve gives Tom 7 pears, and Eve
leaves", but not "Eve gives Tom 7 pears, and Tom leaves".
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    intermediate_tables,
    select_key_and_text,
    small_batches,
    sanitize_text,
    join_findings,
)
from panelkit.llm.templates import (
    KIND_BITS,
    NAME,
    NUMBER,
    UNIT,
    TemplateTokenizer,
    Windows,
    build_window_columns,
)
from panelkit.llm.words import chunks
from panelkit.sources.scratch import materialize_to_parquet

ITEM_KEY_COLUMNS = ["item_id", "item_hash"]
WINDOW_SCHEMA = (
    "digest long, position long, slots array<long>, n_tokens long, verbatim boolean"
)

# An item shorter than the window size forms one window. Below this length it would match by chance.
MIN_ITEM_TOKENS = 5

# Number of 64-bit words in the Bloom filter for document windows: 8 MB for any benchmark size.
BLOOM_FILTER_SIZE = 1 << 20


def mark_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, **options: float
) -> DataFrame:
    """Add a ``contaminated`` flag to each row, passing ``options`` to :func:`benchmark_matches`.

    Also adds ``n_items``, plus the ``item_id``, ``coverage`` and ``match`` (``verbatim`` or
    ``template``) of the item with the highest coverage. These three are null for uncontaminated
    rows. Null and empty texts are never flagged.
    """
    matches_df = benchmark_matches(docs, benchmark_df, **options)
    best_match = F.max(F.struct("coverage", "verbatim", "item_id")).alias("best")
    doc_matches_df = matches_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), best_match
    )

    def build_result_columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "n_items": F.zeroifnull(finding.n_items),
            "item_id": finding.best.item_id,
            "coverage": finding.best.coverage,
            "match": F.when(finding.best.verbatim, "verbatim").when(
                finding.isNotNull(), "template"
            ),
        }

    return join_findings(
        docs,
        broadcast_if_small(doc_matches_df, matches_df.count()),
        build_result_columns,
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_verbatim_words: int = 13,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return one row per document key and matching benchmark item (``item_id``, ``text``).

    An item matches if consistent alignments cover at least ``min_coverage`` of its tokens, or at
    least ``min_verbatim_words`` of its words verbatim. An alignment is consistent if all name
    bindings are one-to-one, and the one-to-one ratio across name, number and unit bindings is at
    least ``min_consistency``. This tolerates two numbers in an item being equal by coincidence.

    Items are deduplicated. Those under five tokens, including null and empty ones, never match.
    """
    if window < MIN_ITEM_TOKENS:
        raise ValueError(f"window must be at least {MIN_ITEM_TOKENS}")

    def select_item_windows(windows: Windows) -> np.ndarray:
        bounds = windows.tokens.bounds
        spans_item = np.isin(
            windows.starts, bounds[:-1][np.diff(bounds) == windows.width]
        )
        return np.flatnonzero(spans_item | (windows.width == window))

    items_df = benchmark_df.selectExpr(
        "bigint(item_id)", "xxhash64(text)", "text"
    ).toDF(*ITEM_KEY_COLUMNS, "text")
    with small_batches(docs.sparkSession), intermediate_tables() as materialize:
        candidate_widths = range(MIN_ITEM_TOKENS, window + 1)
        item_windows_df = materialize(
            _extract_windows(
                items_df.distinct(),
                ITEM_KEY_COLUMNS,
                candidate_widths,
                select_item_windows,
            )
        )
        widths = [
            row[0]
            for row in item_windows_df.select(F.size("slots")).distinct().collect()
        ]
        doc_windows_df = _extract_windows(
            select_key_and_text(docs),
            DOC_KEY_COLUMNS,
            widths,
            _build_bloom_filter(item_windows_df),
        )
        window_matches_df = doc_windows_df.alias("doc").join(
            broadcast_if_small(item_windows_df).alias("item"), "digest"
        )

        pair_key = [*DOC_KEY_COLUMNS, *ITEM_KEY_COLUMNS]
        grouped_alignments = _find_alignments(
            window_matches_df, min_consistency
        ).groupBy(*pair_key, "verbatim", "n_tokens")
        coverage_df = grouped_alignments.agg(
            F.expr("size(array_distinct(flatten(collect_set(places)))) AS n")
        )
        matches_df = coverage_df.withColumn(
            "coverage", F.col("n") / F.col("n_tokens")
        ).filter(
            f"coverage >= {min_coverage} OR verbatim AND n >= {min_verbatim_words}"
        )
        best_match = F.max(F.struct("coverage", "verbatim")).alias("best")
        return materialize_to_parquet(
            matches_df.groupBy(*pair_key)
            .agg(best_match)
            .select(*DOC_KEY_COLUMNS, "item_id", "best.*")
        )


def _extract_windows(
    texts_df: DataFrame,
    key: Sequence[str],
    widths: Sequence[int],
    select_windows: Callable[[Windows], np.ndarray],
) -> DataFrame:
    """Return the token windows chosen by ``select_windows``, with each text's ``key`` columns."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = TemplateTokenizer()
        for batch in batches:
            for rows in chunks(batch["text"]):
                for windows in tokenizer.windows(batch["text"][rows], widths):
                    columns = build_window_columns(windows, select_windows(windows))
                    text_idx = columns.pop("text")
                    yield pa.record_batch(
                        {k: batch[k][rows].take(text_idx) for k in key} | columns
                    )

    schema = ", ".join([*(f"{name} long" for name in key), WINDOW_SCHEMA])
    return texts_df.withColumn("text", sanitize_text()).mapInArrow(
        extract_partition, schema
    )


def _build_bloom_filter(digests_df: DataFrame) -> Callable[[Windows], np.ndarray]:
    """Broadcast a Bloom filter of the digests and return a function that selects matching windows.

    The filter has no false negatives and few false positives.
    """
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))" for shift in (32, 40)
    )
    grouped_digests = digests_df.groupBy(
        F.expr(f"digest & {BLOOM_FILTER_SIZE - 1}").alias("cell")
    )
    nonzero_words = grouped_digests.agg(
        F.expr(f"bit_or({bitmask_sql}) AS bits")
    ).toArrow()
    bitset = np.zeros(BLOOM_FILTER_SIZE, np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = digests_df.sparkSession.sparkContext.broadcast(bitset)

    def select_candidates(windows: Windows) -> np.ndarray:
        digests = windows.digests
        bits = broadcast_bitset.value[digests & (BLOOM_FILTER_SIZE - 1)]
        return np.flatnonzero(
            bits >> (digests >> 32 & 63) & bits >> (digests >> 40 & 63) & 1
        )

    return select_candidates


def _find_alignments(window_matches_df: DataFrame, min_consistency: float) -> DataFrame:
    """Return consistent alignments and the item token positions (``places``) they cover."""

    def filter_bindings_sql(*kinds: int) -> str:
        predicate = (
            f"b.theirs & {(1 << KIND_BITS) - 1} IN ({', '.join(map(str, kinds))})"
        )
        return f"filter(bindings, b -> {predicate})"

    def is_one_to_one_sql(bindings_expr: str, min_ratio: float) -> str:
        distinct_counts = ", ".join(
            f"size(array_distinct({bindings_expr}.{side}))"
            for side in ("theirs", "ours")
        )
        return f"least({distinct_counts}) >= {min_ratio} * size({bindings_expr})"

    alignment_key = [
        *DOC_KEY_COLUMNS,
        *ITEM_KEY_COLUMNS,
        "verbatim",
        "n_tokens",
        "shift",
    ]
    windows_df = window_matches_df.selectExpr(
        *DOC_KEY_COLUMNS,
        *ITEM_KEY_COLUMNS,
        "item.verbatim",
        "item.n_tokens",
        "doc.position - item.position AS shift",
        "sequence(item.position, item.position + size(item.slots) - 1) AS places",
        "zip_with(item.slots, doc.slots, (a, b) -> (a AS theirs, b AS ours)) AS bindings",
    )
    alignments_df = windows_df.groupBy(*alignment_key).agg(
        F.expr("array_distinct(flatten(collect_set(places))) AS places"),
        F.expr(
            f"array_distinct(flatten(collect_set({filter_bindings_sql(NAME, NUMBER, UNIT)}))) AS bindings"
        ),
    )
    name_consistent_df = alignments_df.filter(
        is_one_to_one_sql(filter_bindings_sql(NAME), 1)
    )
    return name_consistent_df.filter(is_one_to_one_sql("bindings", min_consistency))
