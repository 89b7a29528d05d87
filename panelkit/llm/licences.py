"""Paragraph-level licence detection for documents."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.fitting import sigmoid
from panelkit.llm.frames import sample_by_hash, sanitize_text, with_derived_columns
from panelkit.llm.licence_model import CLASSES, UNKNOWN, LicenceModel, make_examples
from panelkit.llm.words import lengths_to_bounds, map_texts, bounds_to_segment_ids

NO_LICENCE = "none"

# A paragraph ends at a blank line or a line break after a sentence. Other breaks are line wrapping.
PARAGRAPH_END = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[^\S\n]*\n)\s*")

# Maximum length of a line sampled as an example of ordinary prose.
MAX_PROSE_BYTES = 1000

FINDINGS_SCHEMA = (
    "array<struct<paragraph: int, family: string, probability: double, share: double>>"
)
FINDING_ARROW_TYPE = pa.struct(
    {"paragraph": pa.int32(), "family": pa.string(), "probability": "f8", "share": "f8"}
)


def fit_licence_model(docs: DataFrame, max_examples: int = 4000) -> LicenceModel:
    """Train the classifier on ``max_examples`` paragraphs, holding out a quarter for calibration.

    Examples are generated from reference licence texts and up to ``max_examples`` corpus lines,
    sampled by hash, which serve as negatives and as surrounding context. An empty corpus still
    produces a working model.
    """
    sampled_docs = sample_by_hash(docs.select("text"), max_examples)
    lines = sampled_docs.select(F.explode(F.split(sanitize_text(), "\n")).alias("line"))
    lines = lines.filter(F.octet_length("line").between(1, MAX_PROSE_BYTES))
    sampled_lines = (
        lines.withColumn("lot", F.xxhash64("line")).orderBy("lot").limit(max_examples)
    )
    examples = make_examples(
        [row.line for row in sampled_lines.collect()], max_examples
    )
    model = LicenceModel()
    model.fit(examples[max_examples // 4 :])
    model.calibrate(examples[: max_examples // 4])
    return model


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_share: float = 0.75,
) -> DataFrame:
    """Classify each row's paragraphs and add licence columns, without a shuffle.

    ``licence_findings`` lists each zero-based ``paragraph`` and ``family`` whose ``probability``
    is at least ``min_probability``. Its ``share`` is the fraction of the closest template's
    bigrams found in the paragraph. A share of at least ``min_share`` confirms the finding.

    ``licence_families`` lists the confirmed families in sorted order. ``licence`` is the most
    probable one, with ties going to the last by name. It is ``unknown`` if there are findings but
    none is confirmed, and ``none`` if there are no findings, as for null or empty text. Rows are
    scanned independently.
    """

    def classify(texts: pa.Array) -> pa.Array:
        doc_paragraphs = [PARAGRAPH_END.split(text) for text in texts.to_pylist()]
        bounds = lengths_to_bounds(list(map(len, doc_paragraphs)))
        rows, feature_ids = model.features(
            pa.array(doc_paragraphs, pa.list_(pa.string())).flatten()
        )
        probabilities = sigmoid(model.log_odds(bounds[-1], rows, feature_ids))
        text_ids = bounds_to_segment_ids(bounds)
        findings = [[] for _ in doc_paragraphs]
        for row, class_id in np.argwhere(probabilities >= min_probability):
            family = CLASSES[class_id]
            row_features = feature_ids[slice(*rows.searchsorted([row, row + 1]))]
            scores = probabilities[row, class_id], model.template_share(
                family, row_features
            )
            findings[text_ids[row]].append(
                (row - bounds[text_ids[row]], family, *scores)
            )
        return pa.array(findings, pa.list_(FINDING_ARROW_TYPE))

    def summarize_findings(findings: Column) -> dict[str, Column]:
        confirmed = F.filter(
            findings, lambda f: (f.share >= min_share) & (f.family != UNKNOWN)
        )
        ranked = F.transform(
            confirmed, lambda f: F.struct(f.probability, f.family.alias("family"))
        )
        fallback = F.when(F.size(findings) > 0, UNKNOWN).otherwise(NO_LICENCE)
        return {
            "licence": F.coalesce(F.array_max(ranked).family, fallback),
            "licence_families": F.sort_array(F.array_distinct(confirmed.family)),
            "licence_findings": findings,
        }

    return with_derived_columns(
        docs, map_texts(classify, FINDINGS_SCHEMA), summarize_findings
    )
