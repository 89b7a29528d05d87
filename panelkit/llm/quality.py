"""Document quality filtering based on sequence labelling of lines as content or boilerplate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.crf import LinearChainCRF, fit_crf
from panelkit.llm.frames import sample_by_hash, sanitize_text, with_derived_columns
from panelkit.llm.line_features import FEATURES, compute_text_metrics
from panelkit.llm.words import (
    lengths_to_bounds,
    chunks,
    map_texts,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
)

CONTENT, BOILERPLATE = 0, 1
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum number of lines per training sequence. Texts are never split for decoding.
TRAINING_LINES = 32


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000
) -> LinearChainCRF:
    """Train a CRF that classifies lines as content or boilerplate.

    ``labels`` provides a ``quality`` of 0 or 1 for a subset of ``doc_id`` values. Lines of a good
    document are labelled as content unless they duplicate an earlier line; all other lines are
    labelled as boilerplate. At most ``max_examples`` documents are sampled by hash, and from those
    at most ``max_examples`` sequences of up to :data:`TRAINING_LINES` lines are collected.

    Label rows with nulls are ignored, and the minimum is used if a document has multiple labels.
    If there are no labelled lines, the model classifies everything as content.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality").cast("int") > 0).alias("good"))
    sampled_labels = sample_by_hash(doc_labels, max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sequences = examples.select(sanitize_text().alias("text"), "good").mapInArrow(
        _training_sequences, "features array<double>, labels array<long>"
    )
    sample = (
        sequences.orderBy(F.xxhash64("features", "labels"))
        .limit(max_examples)
        .toArrow()
    )
    return fit_crf(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES)),
        pc.list_flatten(sample["labels"]).to_numpy(),
        lengths_to_bounds(pc.list_value_length(sample["labels"]).to_numpy()),
    )


def _training_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"]):
            _, features, _, bounds = compute_text_metrics(batch["text"][rows])
            in_good_doc = batch["good"][rows].to_numpy(zero_copy_only=False)[
                bounds_to_segment_ids(bounds)
            ]
            is_first_occurrence = features[:, FEATURES.index("is_duplicate")] == 0
            labels = np.where(in_good_doc & is_first_occurrence, CONTENT, BOILERPLATE)
            is_sequence_start = concat_ranges(0, np.diff(bounds)) % TRAINING_LINES == 0
            sequence_bounds = np.append(np.flatnonzero(is_sequence_start), len(labels))
            yield pa.record_batch(
                {
                    "features": pa.ListArray.from_arrays(
                        sequence_bounds * len(FEATURES), features.ravel()
                    ),
                    "labels": pa.ListArray.from_arrays(sequence_bounds, labels),
                }
            )


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, line labels and a ``kept`` flag to each row, without a shuffle.

    ================== ==========================================================================
    ``n_words``        number of words, delimited by ASCII whitespace
    ``word_chars``     number of code points in words
    ``n_symbols``      number of characters from ``#*$%&|<>``
    ``n_dup_lines``    number of non-blank lines that duplicate an earlier line
    ``n_repeat_words`` number of words in trigrams that occur more than once in the text
    ``base_failed``    under ``min_words``, or over ``max_repeat_percent`` of repeated words
    ``kept``           not ``base_failed``, and ``content_share`` >= ``min_content_share``
    ``content_share``  fraction of words that are in content lines; 0 if there are no words
    ``is_content``     the model's best label sequence: one flag per non-blank line
    ================== ==========================================================================

    Rows are evaluated independently. A null or empty text has counts of 0 and is not kept.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        counts, features, words_per_line, bounds = compute_text_metrics(texts)
        is_content = model.decode(features, bounds) == CONTENT
        content_share = segment_sums(words_per_line * is_content, bounds) / np.maximum(
            counts["n_words"], 1
        )
        fields = [*(counts[name] for name in COUNT_COLUMNS), content_share]
        fields.append(pa.ListArray.from_arrays(bounds, is_content))
        return pa.StructArray.from_arrays(
            fields, [*COUNT_COLUMNS, "share", "is_content"]
        )

    def build_columns(metrics: Column) -> dict[str, Column]:
        too_repetitive = (
            100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < min_words) | too_repetitive
        return {name: metrics[name] for name in COUNT_COLUMNS} | {
            "base_failed": base_failed,
            "kept": ~base_failed & (metrics.share >= min_content_share),
            "content_share": metrics.share,
            "is_content": metrics.is_content,
        }

    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    metrics_col = map_texts(
        score_texts, f"{counts_schema}, share double, is_content array<boolean>"
    )
    return with_derived_columns(docs, metrics_col, build_columns)
