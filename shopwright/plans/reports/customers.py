"""Reports on customer churn risk and product ratings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shopwright.functions.dates import days_between
from shopwright.functions.money import mean
from shopwright.functions.sql import aliased_columns
from shopwright.plans import facts
from shopwright.sources.shop import Source, open_shop


def churn_risk(
    spark: SparkSession,
    source: Source,
    months: int = facts.CHURN_MONTHS,
    limit: int = 20,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return active customers with no order in over ``months`` months, longest gap first.

    Orders of any status count as activity. Customers with no dated orders are not considered at
    risk and are excluded. Ties in days inactive are broken by ascending customer id. If ``as_of``
    is set, later orders are ignored.
    """
    shop = open_shop(spark, source)
    return (
        shop["pedido"]
        .filter(facts.placed_as_of_expr(as_of))
        .groupBy(*aliased_columns(id_cliente="cliente_id"))
        .agg(*aliased_columns(last_order_at="max(dt_pedido)"))
        .withColumn("today", facts.reference_time(shop, as_of))
        .join(shop["tb_cliente"], "id_cliente")
        .filter(facts.at_risk(months))
        .selectExpr(
            "id_cliente AS customer_id",
            "nome AS name",
            "email",
            "last_order_at",
            f"{days_between('last_order_at', 'today')} AS days_inactive",
        )
        .orderBy(desc("days_inactive"), "customer_id")
        .limit(limit)
    )


def product_ratings(
    spark: SparkSession,
    source: Source,
    min_reviews: int = facts.MIN_REVIEWS,
    low_rating: int = facts.LOW_RATING,
    limit: int = 15,
) -> DataFrame:
    """Return top-rated products with at least ``min_reviews`` reviews and their low-rating counts.

    Repeat reviews are not deduplicated. Products are ranked by rounded mean, then by review count.
    """
    shop = open_shop(spark, source)
    agg_exprs = aliased_columns(
        review_count="count(*)",
        avg_rating=mean("nota", precision=12),
        low_rating_count=f"count_if(nota <= {low_rating:d})",
    )
    rating_stats = shop["avaliacao_produto"].groupBy("produto_id").agg(*agg_exprs)
    return (
        facts.products(shop, "nome_produto AS product_name")
        .join(rating_stats.filter(f"review_count >= {min_reviews:d}"), "produto_id")
        .withColumnRenamed("produto_id", "product_id")
        .orderBy(desc("avg_rating"), desc("review_count"), "product_id")
        .limit(limit)
    )
