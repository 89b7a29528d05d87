"""Integration tests for the pipeline stages on the sample corpus with injected test cases."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelkit.llm import decontamination, packing, quality, words
from panelkit.llm.queries import read_corpus_table
from panelkit.sources.scratch import materialize_to_parquet
from tests.llm.corpus import make_docs_df, make_edge_case_docs, random_prose


def test_each_stage_removes_expected_docs_and_keeps_clean_docs(spark, sample_dir):
    rng = random.Random(16)
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    original_text = random_prose(rng, 8)
    unique_text = random_prose(rng)
    injected_docs = {
        -10: original_text,
        -9: original_text.split("\n")[0] + "\n" + unique_text,
        -8: random_prose(rng).replace(" ", " | "),
        -7: original_text,
        -6: original_text.replace("\n", " "),
        -5: f"{random_prose(rng)} {benchmark_text} {random_prose(rng)}",
    }
    sample_df = read_corpus_table(spark, sample_dir)
    docs_df = sample_df.unionByName(
        make_docs_df(spark, [*injected_docs.items(), *make_edge_case_docs()]), True
    )
    input_dtypes, remaining_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == input_dtypes
        remaining_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.filter("doc_id BETWEEN -10 AND -1").collect()
            )
        )
    assert remaining_ids == [
        [-10, -9, -7, -6, -5],
        [-10, -9, -6, -5],
        [-10, -9, -5],
        [-10, -9],
    ]

    rows = docs_df.collect()
    assert {row.text for row in rows if row.doc_id in injected_docs} == {
        original_text,
        unique_text,
    }
    assert all(
        row.n_chars == len(row.text) and row.kept in ("own", None) for row in rows
    )
    assert len({row.text for row in rows}) == len(rows) > 0.6 * sample_df.count()
    packed_df = corpus_pipeline.pack(spark, docs_df, sample_dir)
    assert packed_df.filter("start = 0").count() == len(rows)


@pytest.mark.parametrize(
    "name", ["quality_rules", "near_dedup", "decontamination", "packing"]
)
def test_stage_processes_all_text_in_small_arrow_batches(
    spark, sample_dir, monkeypatch, name
):
    n_bytes = spark.sparkContext.accumulator(0)
    n_oversized_batches = spark.sparkContext.accumulator(0)
    original_chunks = words.chunks

    def chunks_spy(texts, *args):
        n_bytes.add(texts.nbytes)
        n_oversized_batches.add(int(texts.nbytes > 3 << 20))
        return original_chunks(texts, *args)

    for module in (words, quality, decontamination, packing):
        monkeypatch.setattr(module, "chunks", chunks_spy)
    rng = random.Random(17)
    texts = [random_prose(rng, 40, 50) for _ in range(400)]
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_batch_size = spark.conf.get(batch_size_key)

    stage = dict(corpus_pipeline.STAGES)[name]
    stage(spark, make_docs_df(spark, enumerate(texts)).coalesce(1), sample_dir).count()
    assert n_bytes.value >= sum(map(len, texts)) > 4 << 20
    assert n_oversized_batches.value == 0
    assert spark.conf.get(batch_size_key) == original_batch_size


def test_empty_tables_produce_no_sequences(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(Path(sample_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
