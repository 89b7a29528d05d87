"""Queries that run each corpus operator on a data directory with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import mark_contaminated
from panelkit.llm.frames import small_batches
from panelkit.llm.licences import fit_licence_model, scan_licences
from panelkit.llm.line_dedup import remove_similar_lines
from panelkit.llm.near_dedup import mark_near_duplicates
from panelkit.llm.packing import bucket_sequences, decompose
from panelkit.llm.quality import COUNT_COLUMNS, fit_line_model, evaluate_quality
from panelkit.llm.sharding import assign_shards, stored_size
from panelkit.llm.substring_dedup import remove_repeats
from panelkit.sources.tables import table_path

N_SHARDS = 16
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MAX_SEQUENCE = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence and the paragraphs that state it."""
    docs = read_corpus_table(spark, data_dir)
    scanned = scan_licences(docs, fit_licence_model(docs))
    return scanned.select("doc_id", "licence", "licence_families", "licence_findings")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    cleaned = remove_similar_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_lines", "removed_lines", "text")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, (generate_subscripts(own, 1) - 1)::INTEGER AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS own FROM documents)
), sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^ \t\r]+')) AS words, len(words) AS size
    FROM lines
), postings AS (SELECT place, size, unnest(words) AS word FROM sets),
later AS (
    SELECT a.place FROM postings a JOIN postings b USING (word)
    WHERE b.place < a.place AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), cleaned AS (
    SELECT doc_id, list(line_no ORDER BY line_no) FILTER (gone) AS numbers,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), '') AS text
    FROM (SELECT *, place IN (FROM later) AS gone FROM sets) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(numbers), 0)::INTEGER AS n_removed_lines,
       coalesce(numbers, []) AS removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = evaluate_quality(docs, model)
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "content_share"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with long duplicate passages removed, along with the removed spans."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_chars", "removed_spans", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the most coverage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    marked = mark_contaminated(read_corpus_table(spark, data_dir), benchmark)
    return marked.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "match"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id of the first document in its near-duplicate cluster."""
    marked = mark_near_duplicates(read_corpus_table(spark, data_dir))
    return marked.select("doc_id", "class_id", "is_duplicate")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words,
           greatest(len(words) - 4, 1) AS size
    FROM documents
), bags AS (
    SELECT doc_id, size, shingle, count(*) AS n
    FROM (
        SELECT doc_id, size, unnest([words[i : i + 4] FOR i IN generate_series(1, size)]) AS shingle
        FROM texts
    )
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * sum(least(a.n, b.n)) >= 4 * (a.size + b.size - sum(least(a.n, b.n)))
), reached(doc_id, other) AS (
    FROM links UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, min(other) AS class_id, class_id < doc_id AS is_duplicate
FROM reached GROUP BY doc_id
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 contiguous shards of roughly equal byte size."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, N_SHARDS, F.col("size")).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard"
    )


def sequence_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = decompose(
        docs, os.path.join(resolved_dir, TOKENIZER), END_ID, MAX_SEQUENCE
    )
    with small_batches(docs.sparkSession):
        return bucket_sequences(
            pieces.selectExpr(
                "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
            )
        )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences with power-of-two lengths and return the manifest."""
    return sequence_manifest(read_corpus_table(spark, data_dir))
