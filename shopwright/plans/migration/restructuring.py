"""Multi-table repairs: merge duplicate accounts and decompose a functional dependency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.differences import UNCHANGED, compare_rows
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.plans.audits.customers import duplicate_customer_groups
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.runtime import materialize, map_concurrently
from shopwright.schema.legacy import ADDRESSES, CUSTOMERS, LEGACY, ORDERS, REVIEWS
from shopwright.schema.spec import Table
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_shop

_REPORT_ALIASES = {
    "id_endereco": "address_id",
    "cep": "postcode",
    "cidade": "city",
    "uf": "state",
}


def merge_duplicate_customers(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Merge duplicate accounts into the one with the lowest id, and return counts per survivor.

    The surviving account keeps its own values and inherits the others' addresses, orders and
    reviews. Only its latest review of each product is kept. Besides the four merged tables, the
    target contains ``removed_accounts``, each with its ``survivor_id``, and ``dropped_reviews``.
    """
    shop = open_shop(spark, source)
    out = prepare_output_folder(spark, target, "merged-customers", source)
    groups = duplicate_customer_groups(spark, shop)
    id_mapping = groups.selectExpr(
        "customer_id AS cliente_id", "group_id AS survivor_id"
    )
    id_mapping = materialize(id_mapping, "accounts")

    def remap_customer_ids(table: Table) -> DataFrame:
        rows = lookup(shop[table.name], id_mapping, "cliente_id", spread_by=table.id)
        return rows.withColumn("cliente_id", coalesce("survivor_id", "cliente_id"))

    candidates = remap_customer_ids(REVIEWS).filter("survivor_id IS NOT NULL")
    candidates = candidates.select(*facts.REVIEW_PAIR, *facts.REVIEW_KEY)
    superseded = candidates.join(facts.latest_reviews(candidates), REVIEWS.id, "anti")
    superseded = materialize(superseded.select(REVIEWS.id), "dropped-reviews")
    removed = id_mapping.filter("cliente_id != survivor_id").toDF(
        CUSTOMERS.id, "survivor_id"
    )
    reviews = remap_customer_ids(REVIEWS).select(*REVIEWS.column_names)
    tables = {
        CUSTOMERS.name: shop[CUSTOMERS.name].join(removed, CUSTOMERS.id, "anti"),
        "removed_accounts": shop[CUSTOMERS.name].join(removed, CUSTOMERS.id),
        ADDRESSES.name: remap_customer_ids(ADDRESSES).select(*ADDRESSES.column_names),
        ORDERS.name: remap_customer_ids(ORDERS).select(*ORDERS.column_names),
        REVIEWS.name: reviews.join(superseded, REVIEWS.id, "anti"),
        "dropped_reviews": reviews.join(superseded, REVIEWS.id, "semi"),
    }
    written = map_concurrently(
        spark, tables, lambda name: out.write(name, tables[name])
    )

    ids_by_metric = {
        "accounts_removed": written["removed_accounts"].select("survivor_id"),
        "address_count": written[ADDRESSES.name].select("cliente_id"),
        "order_count": written[ORDERS.name].select("cliente_id"),
        "review_count": written[REVIEWS.name].select("cliente_id"),
        "reviews_dropped": written["dropped_reviews"].select("cliente_id"),
    }
    rows = (
        ids.toDF("customer_id").withColumn(name, lit(True))
        for name, ids in ids_by_metric.items()
    )
    counts = aliased_columns(**{name: f"count({name})" for name in ids_by_metric})
    return (
        union_all(rows)
        .groupBy("customer_id")
        .agg(*counts)
        .filter("accounts_removed > 0")
    )


def normalize_addresses(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    table: str = ADDRESSES.name,
    determinant: str = "cep",
    dependents: Sequence[str] = ("cidade", "uf"),
) -> DataFrame:
    """Move functionally dependent columns, by default city and state, into a ``lookup`` table.

    Each determinant value maps to its most frequent dependent values, with ties broken by the
    lowest id. Rows that differ from those, or have a null determinant, keep their own values in
    ``exceptions``. The job fails unless the three written tables reconstruct the original. The
    result contains each row's lookup values, plus its own values if it is an exception.
    """
    rows = open_shop(spark, source)[table]
    key = LEGACY[table].id
    out = prepare_output_folder(spark, target, "split-dependency", source)
    values = f"struct({', '.join(map(quote, dependents))})"

    variants = rows.filter(f"{quote(determinant)} IS NOT NULL").groupBy(
        determinant, *dependents
    )
    most_frequent = (
        variants.agg(*aliased_columns(rank=f"struct(-count(*), min({key}))"))
        .groupBy(determinant)
        .agg(*aliased_columns(usual=f"min_by({values}, rank)"))
    )
    most_frequent = out.write("lookup", most_frequent.select(determinant, "usual.*"))
    most_frequent = most_frequent.select(determinant, *aliased_columns(usual=values))
    compared = lookup(rows, most_frequent, determinant, spread_by=key)
    outputs = {
        table: rows.drop(*dependents),
        "exceptions": compared.filter(f"NOT {values} <=> usual").select(
            key, *dependents
        ),
    }
    base, exceptions = map_concurrently(
        spark, outputs, lambda name: out.write(name, outputs[name])
    ).values()

    joined = lookup(base, most_frequent, determinant, spread_by=key, keys_from=rows)
    joined = joined.join(
        exceptions.select(key, *aliased_columns(own=values)), key, "left"
    )
    restored = joined.selectExpr("*", "coalesce(own, usual) AS found").select(
        "*", "found.*"
    )
    if (
        not compare_rows(rows, restored, [key])
        .filter(f"change != '{UNCHANGED}'")
        .isEmpty()
    ):
        raise ValidationFailed(f"the tables in {out.path} don't restore {table}")

    aliases = {column: _REPORT_ALIASES.get(column, column) for column in rows.columns}
    return joined.selectExpr(
        *(f"{column} AS {aliases[column]}" for column in (key, determinant)),
        *(f"usual.{column} AS {aliases[column]}" for column in dependents),
        "own IS NOT NULL AS is_exception",
        *(f"own.{column} AS own_{aliases[column]}" for column in dependents),
    )
