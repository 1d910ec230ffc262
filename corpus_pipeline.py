"""Corpus pipeline: language ID, quality filtering, deduplication, decontamination, tokenization.

Each stage takes the full output of the previous stage and the table directory. All stages except
the last preserve the input columns, regardless of their names.

The first stage drops texts that are null, empty or contain no letters. Given such a text directly,
the later stages respectively drop it as low quality, group it with other texts that have no words,
treat it as uncontaminated, and encode it as an empty token list. Nulls in other columns never cause
a row to be dropped. Long texts are not truncated, duplicate rows are removed in the third stage,
and empty input produces empty output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shopwright.llm.bpe import encode_documents
from shopwright.llm.corpus import held_out, read_table, read_training_labels
from shopwright.llm.decontamination import drop_contaminated
from shopwright.llm.language import train_language_model
from shopwright.llm.quality import MIN_QUALITY, train_quality_model
from shopwright.llm.simhash import drop_near_duplicates
from shopwright.llm.tokenizing import read_definition
from shopwright.runtime import materialize

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents detected as one of the languages in the ``lang`` column.

    If there are no language labels, log a warning and keep every text that contains a letter.
    """
    model = train_language_model(docs.filter(~held_out()))
    if not model.languages:
        log.warning(
            "no language could be learned, so only texts without a letter are dropped"
        )
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(model.predict("text").accepted)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents that score below ``MIN_QUALITY``."""
    model = train_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item long enough to indicate contamination."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and SHA-256 of the decoded text for each document."""
    return encode_documents(docs, read_definition(), decode=True).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
