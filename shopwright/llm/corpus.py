"""Helpers for reading corpus tables, splitting off the holdout fold and sampling training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from shopwright.functions.sql import aliased_columns
from shopwright.runtime import materialize, get_shuffle_partitions
from shopwright.sources.folder import Folder, Location

_NUM_FOLDS = 5


def read_table(spark: SparkSession, source: Location, name: str) -> DataFrame:
    return Folder(spark, os.fspath(source)).read(name)


def held_out() -> Column:
    """Return a predicate for rows whose ``doc_id`` is null or hashes to the 20% holdout fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(True))


def read_training_labels(
    spark: SparkSession, source: Location, column: str
) -> DataFrame:
    """Read ``doc_id`` and ``column`` (as ``label``) from ``labels``, excluding the holdout fold."""
    labels = read_table(spark, source, "labels").filter(~held_out())
    return labels.select("doc_id", col(column).alias("label"))


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the maximum non-null ``label`` for each labeled ``doc_id`` in ``docs``."""
    max_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(label)"))
    )
    return max_labels.join(docs.select("doc_id").distinct(), "doc_id")


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` candidates and join in their full ``text``.

    ``candidates`` must be unique on ``doc_id``. The rows with the lowest ``doc_id`` hashes are
    selected, so the sample is deterministic. If an id has several texts, the minimum is used.
    """
    sampled = candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    joined = docs.select("doc_id", "text").join(
        broadcast(materialize(sampled, "sample")), "doc_id"
    )
    texts = joined.groupBy(*candidates.columns).agg(*aliased_columns(text="min(text)"))
    return texts.repartition(
        get_shuffle_partitions(docs.sparkSession), *candidates.columns
    )
