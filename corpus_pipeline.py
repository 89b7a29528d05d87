"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``documents``, ``labels`` and ``benchmark``. All but the last preserve the columns of ``docs``.
Every stage accepts empty input and treats rows with the same id and text as one document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import mark_contaminated
from panelkit.llm.frames import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    intermediate_tables,
    apply_filter_step,
    select_key_and_text,
    small_batches,
    join_findings,
)
from panelkit.llm.line_dedup import remove_similar_lines
from panelkit.llm.near_dedup import drop_near_duplicates
from panelkit.llm.quality import fit_line_model, evaluate_quality
from panelkit.llm.queries import read_corpus_table, sequence_manifest
from panelkit.sources.scratch import materialize_to_parquet


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or mostly boilerplate."""
    # Evaluate eagerly; otherwise the caller's job would process the texts in large batches.
    with small_batches(spark):
        model = fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
        quality_df = evaluate_quality(select_key_and_text(docs), model)
        rejected_df = broadcast_if_small(
            materialize_to_parquet(
                quality_df.filter("NOT kept").select(*DOC_KEY_COLUMNS).distinct()
            )
        )

    def build_result_columns(finding: Column) -> dict[str, Column]:
        return {"kept": finding.isNull()}

    return apply_filter_step(
        docs,
        lambda df: join_findings(df, rejected_df, build_result_columns).filter("kept"),
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, dropping documents left blank as a result."""
    has_content = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    deduped_df = apply_filter_step(
        docs, lambda df: remove_similar_lines(df).filter(has_content)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicate documents."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_filter_step(
        docs, lambda df: mark_contaminated(df, benchmark_df).filter("NOT contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences with power-of-two lengths, one row per sequence."""
    return sequence_manifest(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with intermediate_tables() as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(STAGES[-1][1](spark, docs, sf_dir))
