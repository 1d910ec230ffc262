"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

import corpus_pipeline
from shopwright.runtime import inline_table, materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_each_stage_drops_expected_documents(spark, sample, corpus, tokenizer):
    quality_texts = (
        corpus.query("quality == 1 and lang == 'en'").sort_values("n_chars").text
    )
    item = pq.read_table(f"{sample}/benchmark.parquet")["text"][0].as_py()
    words = " ".join(quality_texts).split()
    new_text = " ".join(words[::7])
    long_text = " ".join(words[::-1] * 4)
    # Synthetic documents, keyed by the stage expected to drop them.
    drops_by_stage = {
        "language_id": [(9001, None), (9002, ""), (9003, "123 456")],
        "quality": [(9004, quality_texts.iloc[-20].upper().replace(" ", "!! "))],
        "simhash_dedup": [(9005, new_text), (9006, new_text + " the")],
        "decontamination": [
            (9007, f"{' '.join(words[1:9000:5])} {item[:40]}x{item[41:]}")
        ],
        "bpe": [],
    }
    valid_rows = [
        (9000, new_text),
        (9000, new_text),
        (9008, long_text),
        (None, " ".join(words[2:3000:3])),
    ]
    rows = [
        *valid_rows,
        *(row for dropped in drops_by_stage.values() for row in dropped),
    ]
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    injected_docs = inline_table(spark, rows, "doc_id long, text string")
    docs = with_conflicting_columns(
        docs.unionByName(injected_docs, allowMissingColumns=True)
    )

    is_injected = col("doc_id").isNull() | (col("doc_id") >= 9000)
    columns = docs.columns
    remaining_ids = {doc_id for doc_id, _ in rows}
    assert [name for name, _ in corpus_pipeline.STAGES] == list(drops_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample), name)
        remaining_ids -= {doc_id for doc_id, _ in drops_by_stage[name]}
        assert {
            doc_id for (doc_id,) in collect_rows(docs.filter(is_injected), "doc_id")
        } == remaining_ids
    assert collect_rows(docs.filter("doc_id = 9000"), "token_ids") == [
        (tokenizer.encode(new_text).ids,)
    ]
    assert docs.count() > 0.7 * len(corpus)


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, sample, caplog
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, sample)
    assert collect_rows(filtered_docs, "doc_id", "text") == EDGE_CASE_ROWS[4:]
    assert "no language could be learned" in caplog.text


def test_empty_inputs_produce_empty_output(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{sample}/{name}.parquet")
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert encoded.isEmpty()
