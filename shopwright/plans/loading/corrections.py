"""Suggest corrections for misspelled labels in raw records, using fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import literal, aliased_columns
from shopwright.functions.text import ascii_lower
from shopwright.operators.skew import lookup
from shopwright.operators.spelling import find_nearest_texts
from shopwright.plans.loading.labels import stored_labels
from shopwright.runtime import materialize
from shopwright.schema.legacy import CUSTOMERS
from shopwright.sources import feed
from shopwright.sources.shop import Source, open_shop

_FIELDS = sorted(
    {name for record_type in feed.RECORD_TYPES.values() for name in record_type.labels}
)
_LABELS_TYPE = "array<struct<field: string, label: string, offers: boolean>>"


def suggest_label_corrections(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest stored label of the same field for each unknown label in the feed.

    Labels are e-mails, SKUs, coupon codes, statuses and payment methods. An e-mail defined by a
    customer record in the feed counts as known. Matching uses Levenshtein distance after ASCII
    lowercasing, so the distance is 0 for labels that differ only in ASCII case.

    Among the ``tied_candidates`` at the minimum distance, the row with the lowest id is suggested.
    If no candidate is within ``max_distance``, the suggestion is null.
    """
    shop = open_shop(spark, source)
    lowercase_expr = f"{ascii_lower('label')} AS text"
    stored = stored_labels(shop, _FIELDS).selectExpr("*", lowercase_expr)
    unknown = _count_referenced_labels(shop["carga_bruta"]).join(
        stored, ["field", "label"], "anti"
    )
    unknown = materialize(unknown.selectExpr("*", lowercase_expr), "unknown-labels")

    candidates = stored.groupBy("field", *aliased_columns(nearest="text")).agg(
        *aliased_columns(rows="count(*)", first="min(struct(stored_id, label))")
    )
    matches = find_nearest_texts(unknown, stored, max_distance)
    best_matches = (
        lookup(matches, candidates, ["field", "nearest"], "inner", spread_by="text")
        .groupBy("field", "text", "distance")
        .agg(*aliased_columns(tied="sum(rows)", first="min(first)"))
    )
    return lookup(
        unknown, best_matches, ["field", "text"], spread_by="label"
    ).selectExpr(
        "field",
        "label",
        "record_count",
        "distance",
        "coalesce(tied, 0) AS tied_candidates",
        "first.stored_id AS suggested_id",
        "first.label AS suggested_label",
    )


def _count_referenced_labels(records: DataFrame) -> DataFrame:
    """Count records per ``field`` and ``label``, excluding labels that the feed itself defines."""

    def build_label_exprs(record_type: feed.RecordType) -> list[str]:
        defines_label = record_type.table is CUSTOMERS
        fields = ["email"] if defines_label else record_type.labels
        return [
            f"({literal(name)}, {feed.field_expr(name)}, {literal(defines_label)})"
            for name in fields
        ]

    return (
        feed.get_readable_records(records)
        .selectExpr(
            "id_registro",
            f"inline({feed.array_by_record_type(build_label_exprs, _LABELS_TYPE)})",
        )
        .filter("label IS NOT NULL")
        .groupBy("field", "label")
        .agg(
            *aliased_columns(
                record_count="count(DISTINCT id_registro)", offered="bool_or(offers)"
            )
        )
        .filter("NOT offered")
        .drop("offered")
    )
