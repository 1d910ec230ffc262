"""Jobs that run each operator on a folder of tables with production settings.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id,
url, html). Jobs with large outputs return digests, so that runs and copies can be compared.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json

from shopwright.functions.sql import aliased_columns
from shopwright.llm import (
    bpe,
    byte_bpe,
    decontamination,
    licenses,
    simhash,
    token_records,
    warc,
)
from shopwright.llm.corpus import held_out, read_table, read_training_labels
from shopwright.llm.digests import base32_sha1
from shopwright.llm.embedding_shards import SearchSettings
from shopwright.llm.embeddings import group_by_embedding
from shopwright.llm.fill_in_middle import fill_in_middle, restore
from shopwright.llm.language import train_language_model
from shopwright.llm.license_templates import read_templates, standard_templates
from shopwright.llm.quality import MIN_QUALITY, train_quality_model
from shopwright.llm.tokenizing import read_definition
from shopwright.llm.toxicity import train_toxicity_model
from shopwright.llm.vector_codes import filter_finite_vectors, train_codebooks
from shopwright.operators.skew import lookup
from shopwright.runtime import materialize
from shopwright.sources.folder import Location

log = logging.getLogger(__name__)

__all__ = [
    "archive_pages",
    "identify_languages",
    "score_quality",
    "score_toxicity",
    "find_licenses",
    "group_similar_texts",
    "group_similar_embeddings",
    "find_benchmark_leaks",
    "encode_and_decode",
    "encode_and_decode_bytes",
    "export_token_records",
    "move_middles_to_the_end",
    "compress_embeddings",
]


def archive_pages(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read them back.

    The result describes each page's archived record. For a revisit record, the payload size and
    digest come from the response that it ``refers_to``.
    """
    warc_dir = warc.write_warc(
        read_table(spark, source, "pages"), target, min_revisit_bytes
    )
    records_df = warc.read_warc(spark, warc_dir).select(
        *aliased_columns(
            page_id=f"CAST(headers['{warc.PAGE_ID_FIELD.lower()}'] AS long)",
            record_type="headers['warc-type']",
            response="coalesce(headers['warc-refers-to'], headers['warc-record-id'])",
            payload_bytes="CAST(length(payload) AS long)",
            payload_digest=base32_sha1("payload"),
        )
    )
    records_df = materialize(records_df, "records")
    responses_df = records_df.filter("record_type = 'response'")
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    originals_df = responses_df.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits_df = lookup(
        revisits_df, originals_df.distinct(), "response", spread_by="page_id"
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identify_languages(
    spark: SparkSession, source: Location, min_probability: float | None = None
) -> DataFrame:
    """Predict each document's language. Training excludes the held-out fold."""
    docs_df = read_table(spark, source, "documents")
    prediction = train_language_model(docs_df.filter(~held_out())).predict(
        "text", min_probability
    )
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("prediction")
    )
    return scored_df.select("doc_id", "held_out", "prediction.*")


def score_quality(
    spark: SparkSession, source: Location, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's quality, training on the labels outside the held-out fold."""
    docs_df = read_table(spark, source, "documents")
    model = train_quality_model(docs_df, read_training_labels(spark, source, "quality"))
    return _classify(docs_df, model.score("text"), threshold)


def score_toxicity(
    spark: SparkSession, source: Location, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity, training on votes and labels outside the held-out fold."""
    docs_df = read_table(spark, source, "documents")
    model = train_toxicity_model(
        docs_df.filter(~held_out()), read_training_labels(spark, source, "toxic")
    )
    return _classify(docs_df, model.score("text"), threshold)


def find_licenses(
    spark: SparkSession,
    source: Location,
    templates: Location | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect license notices and full license texts in each document.

    ``templates`` is a local folder of additional templates, each named ``<license id>.txt``.
    """
    all_templates = standard_templates() + (
        read_templates(templates) if templates else []
    )
    return licenses.scan_licenses(
        read_table(spark, source, "documents"), all_templates, min_dice
    )


def group_similar_texts(
    spark: SparkSession, source: Location, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicate documents by SimHash fingerprint and flag one per group to keep."""
    docs_df = read_table(spark, source, "documents")
    return simhash.group_by_simhash(docs_df, shingle_words, max_distance).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def group_similar_embeddings(
    spark: SparkSession, source: Location, min_cosine: float = 0.95
) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity and flag one per group to keep."""
    embeddings_df = read_table(spark, source, "embeddings")
    groups_df, audits_df = group_by_embedding(embeddings_df, SearchSettings(min_cosine))
    audit_summary = audits_df.selectExpr("min(recall)", "max(beam)").first()
    log.info("the lowest audited recall is %s, and the widest beam %s", *audit_summary)
    return groups_df


def find_benchmark_leaks(
    spark: SparkSession, source: Location, error_rate: float = 0.1
) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item.

    Returns one row per ``doc_id``, with the number of items matched in its texts and the distance
    of the closest match. Ties are broken by lowest item id. Items too short to indicate
    contamination do not set the flag and are counted in ``n_short_items``.
    """
    docs_df, benchmark_df = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    matches_df = decontamination.find_contamination(docs_df, benchmark_df, error_rate)
    doc_aggs = aliased_columns(
        n_items="count_if(is_evidence)",
        closest="min(struct(distance, item_id)) FILTER (WHERE is_evidence)",
        n_short_items="count_if(NOT is_evidence)",
    )
    item_aggs = aliased_columns(distance="min(distance)")
    item_matches_df = matches_df.groupBy("doc_id", "item_id", "is_evidence").agg(
        *item_aggs
    )
    leaks_df = item_matches_df.groupBy(struct("doc_id").alias("key")).agg(*doc_aggs)
    doc_keys_df = docs_df.select(struct("doc_id").alias("key")).distinct()
    return doc_keys_df.join(leaks_df, "key", "left").selectExpr(
        "key.doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.distance",
        "coalesce(n_short_items, 0) AS n_short_items",
    )


def encode_and_decode(
    spark: SparkSession, source: Location, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and hash the token ids and decoded text."""
    docs_df = read_table(spark, source, "documents")
    definition = read_definition(tokenizer)
    return bpe.encode_documents(
        docs_df, definition, packed=True, decode=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def encode_and_decode_bytes(
    spark: SparkSession, source: Location, ranks: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text.

    ``ranks`` is a file in tiktoken format. Token ids are hashed as comma-separated decimals.
    """
    docs_df = read_table(spark, source, "documents")
    vocabulary = byte_bpe.Vocabulary.read(ranks)
    return byte_bpe.encode_documents(docs_df, vocabulary, decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def export_token_records(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents' token ids as checksummed binary records, then read them back.

    Returns each record's offset in the concatenated token stream, its length and its CRC-32.
    """
    docs_df = read_table(spark, source, "documents")
    definition = read_definition(tokenizer)
    records_dir = token_records.write_token_records(docs_df, definition, end_id, target)
    return token_records.read_token_records(spark, records_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def move_middles_to_the_end(
    spark: SparkSession,
    source: Location,
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """Apply the fill-in-the-middle (FIM) training transform, invert it, and hash both outputs."""
    docs_df = read_table(spark, source, "documents")
    fim_df = fill_in_middle(docs_df, seed, percent, suffix_first_percent)
    restored = restore(fim_df.output, fim_df.form)
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return fim_df.withColumns(digests).drop("output")


def compress_embeddings(
    spark: SparkSession,
    source: Location,
    parts: int = 4,
    entries: int = 256,
    passes: int = 4,
) -> DataFrame:
    """Quantize each finite vector to one byte per part and report the quantization error.

    ``error`` is the squared distance between a vector and its reconstruction, in units of 1/1024.
    ``label_error`` is the total error per label, with null labels treated as one group.
    """
    vectors_df = filter_finite_vectors(read_table(spark, source, "embeddings"))
    codebooks = train_codebooks(vectors_df, parts, entries, passes)
    label_key = to_json(struct("label")).alias("label")
    encoded_df = vectors_df.select(
        "vec_id", label_key, codebooks.encode("embedding").alias("coded")
    )
    encoded_df = materialize(encoded_df.select("vec_id", "label", "coded.*"), "codes")
    label_errors_df = encoded_df.groupBy("label").agg(
        *aliased_columns(label_error="sum(error)")
    )
    return lookup(encoded_df, label_errors_df, "label", spread_by="vec_id").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256}' AS codebooks_sha256",
    )


def _classify(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
