"""Idempotent merges of raw records into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import all_set, is_in, matching_labels, aliased_columns
from shopwright.operators.ordering import latest_per_key
from shopwright.plans import facts
from shopwright.plans.loading.labels import incoming_coupon_uses, with_stored_id
from shopwright.runtime import materialize, run_concurrently
from shopwright.schema.legacy import ORDER_COUPONS, REVIEWS
from shopwright.sources import feed
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Shop, Source, open_shop
from shopwright.sources.upsert_table import UpsertTable

_REVIEW_KEY = ("customer_id", "product_id")
_MERGED_REVIEWS_SCHEMA = """customer_id bigint, product_id bigint, rating smallint, comment string,
                     reviewed_at timestamp_ntz, action string, record_id bigint"""


def insert_coupon_uses_if_absent(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Append incoming coupon uses to a copy of the stored table, skipping existing keys.

    Returns the whole table, one row per key. Inserted rows carry the lowest record id for that key.
    """
    shop = open_shop(spark, source)
    out = prepare_output_folder(spark, target, "coupon-uses", source)
    table_name = ORDER_COUPONS.name
    key_columns = list(ORDER_COUPONS.primary_key)
    schema = f"{ORDER_COUPONS.schema}, id_registro bigint"
    if not out.has(table_name):
        out.write(
            table_name,
            shop[table_name]
            .distinct()
            .selectExpr(*key_columns, "bigint(NULL) AS id_registro"),
        )

    incoming = incoming_coupon_uses(shop).filter(all_set(key_columns))
    deduplicated = incoming.groupBy(*key_columns).agg(
        *aliased_columns(id_registro="min(id_registro)")
    )
    out.append(
        table_name, deduplicated.join(out.read(table_name, schema), key_columns, "anti")
    )
    return out.read(table_name, schema).toDF("order_id", "coupon_id", "record_id")


def upsert_reviews(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Upsert incoming reviews into a table with one review per customer and product.

    The latest review is kept, with null timestamps treated as oldest. On a tie, the later record
    replaces an earlier or stored one. ``action`` shows whether a row was kept, updated or inserted.
    Records that are invalid or reference an unknown customer or product are written to
    ``set_aside`` with their rejection reasons.
    """
    shop = open_shop(spark, source)
    out = prepare_output_folder(spark, target, "reviews", source)
    table = UpsertTable(out / "reviews", _MERGED_REVIEWS_SCHEMA, _REVIEW_KEY)

    def initialize_table() -> None:
        if table.last_step() < 0:
            table.upsert(0, _stored_reviews(shop))

    _, records = run_concurrently(
        spark,
        initialize_table,
        lambda: materialize(_parse_review_records(shop), "reviews"),
    )

    def upsert_valid_records() -> None:
        valid_df = records.filter("size(reasons) = 0").drop("reasons", "dados")
        incoming = latest_per_key(valid_df, _REVIEW_KEY, ["reviewed_at", "record_id"])
        recency_expr = "struct(reviewed_at, record_id)"
        existing = table.read(keys=incoming).selectExpr(
            *_REVIEW_KEY, f"{recency_expr} AS standing"
        )
        upserts = incoming.join(existing, list(_REVIEW_KEY), "left")
        upserts = upserts.filter(f"standing IS NULL OR {recency_expr} > standing")
        action_expr = "IF(standing IS NULL, 'inserted', 'updated') AS action"
        table.upsert(table.last_step() + 1, upserts.selectExpr("*", action_expr))

    invalid_df = records.filter("size(reasons) > 0").select(
        "record_id", "dados", "reasons"
    )
    run_concurrently(
        spark, upsert_valid_records, lambda: out.write("set_aside", invalid_df)
    )
    return table.read().drop("record_id")


def _stored_reviews(shop: Shop) -> DataFrame:
    return facts.latest_reviews(shop[REVIEWS.name]).selectExpr(
        "cliente_id AS customer_id",
        "produto_id AS product_id",
        "nota AS rating",
        "comentario AS comment",
        "dt_avaliacao AS reviewed_at",
        "'kept' AS action",
        "bigint(NULL) AS record_id",
    )


def _parse_review_records(shop: Shop) -> DataFrame:
    """Parse the feed's review records, resolve their foreign keys and add rejection ``reasons``."""
    records = feed.parse_feed(
        shop["carga_bruta"].filter(is_in("tabela", [REVIEWS.name])).distinct()
    )
    records = records.selectExpr(
        "*", f"{feed.field_expr('email')} AS email", f"{feed.field_expr('sku')} AS sku"
    )
    records = with_stored_id(records, shop, "email", "customer_id")
    records = with_stored_id(records, shop, "sku", "product_id")
    lookup_errors_expr = matching_labels(
        {
            "email: unknown": "email IS NOT NULL AND customer_id IS NULL",
            "sku: unknown": "sku IS NOT NULL AND product_id IS NULL",
        }
    )
    return records.selectExpr(
        *_REVIEW_KEY,
        f"{feed.typed_value_expr(REVIEWS['nota'])} AS rating",
        f"{feed.typed_value_expr(REVIEWS['comentario'])} AS comment",
        f"{feed.typed_value_expr(REVIEWS['dt_avaliacao'])} AS reviewed_at",
        "id_registro AS record_id",
        "dados",
        f"concat({feed.error_messages_expr([REVIEWS.name])}, {lookup_errors_expr}) AS reasons",
    )
