"""Reports on cancellations, coupons, stock and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from shopwright.functions.dates import month_start
from shopwright.functions.money import TOTAL_TYPE, mean, percent, ratio
from shopwright.functions.sql import is_in, aliased_columns, recode
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.runtime import inline_table
from shopwright.schema.codes import CANCELLED, ORDER_STATUSES, PAYMENT_METHODS
from shopwright.schema.legacy import WAREHOUSES
from shopwright.sources.shop import Source, open_shop


def cancellation_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of cancelled orders by order month.

    Orders with an unknown status are excluded. Undated orders form a final row with a null month.
    """
    return (
        facts.orders_with_status(open_shop(spark, source), ORDER_STATUSES)
        .groupBy(*aliased_columns(month=month_start("dt_pedido")))
        .agg(
            *aliased_columns(
                order_count="count(*)",
                cancelled_count=f"count_if(status_id = {CANCELLED})",
            )
        )
        .selectExpr(
            "*", f"{percent('cancelled_count', 'order_count')} AS cancellation_pct"
        )
        .orderBy(asc_nulls_last("month"))
    )


def coupon_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the use count and discount granted per coupon code, most used first.

    The discount comes from the order, not the coupon's face value, so an order with two coupons
    attributes its full discount to each. A null discount counts as a use but is excluded from the
    sum and the mean.
    """
    shop = open_shop(spark, source)
    discounts = shop["pedido"].selectExpr("id_pedido AS pedido_id", "valor_desconto")
    redemptions = lookup(
        shop["pedido_cupom"], discounts, "pedido_id", "inner", spread_by="cupom_id"
    )
    return (
        redemptions.groupBy(*aliased_columns(id_cupom="cupom_id"))
        .agg(
            *aliased_columns(
                use_count="count(*)",
                granted="sum(valor_desconto)",
                known="count(valor_desconto)",
            )
        )
        .join(shop["cupom_desconto"], "id_cupom")
        .selectExpr(
            "codigo AS code",
            "use_count",
            f"CAST(granted AS {TOTAL_TYPE}) AS total_discount",
            f"{ratio('granted', 'known', precision=10)} AS avg_discount",
        )
        .orderBy(desc("use_count"), "code")
    )


def critical_stock(
    spark: SparkSession,
    source: Source,
    threshold: int = facts.CRITICAL_STOCK,
    name_warehouses: bool = False,
) -> DataFrame:
    """Return product-warehouse pairs with net stock (available minus reserved) below ``threshold``.

    Each warehouse is evaluated independently, and results are sorted by ascending net stock.
    ``name_warehouses`` adds a ``warehouse`` column, which is null if the export has no name for it.
    """
    shop = open_shop(spark, source)
    low_stock = facts.stock_below(shop, threshold)
    if name_warehouses:
        has_warehouses = WAREHOUSES.name in shop
        warehouses = (
            shop[WAREHOUSES.name]
            if has_warehouses
            else inline_table(spark, [], WAREHOUSES.schema)
        )
        warehouses = warehouses.selectExpr(
            "id_deposito AS warehouse_id", "nome AS warehouse"
        )
        enriched_df = lookup(
            low_stock, warehouses, "warehouse_id", spread_by="product_id"
        )
        low_stock = enriched_df.select(*low_stock.columns, "warehouse")
    return low_stock.orderBy("net_stock", "product_id", "warehouse_id")


def payment_method_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume, approval rate, mean amount and mean instalments per known payment method.

    The means include declined payments. A payment with a null outcome counts as not approved.
    """
    return (
        open_shop(spark, source)["pagamento"]
        .filter(is_in("forma_id", PAYMENT_METHODS))
        .groupBy("forma_id")
        .agg(
            *aliased_columns(
                txn_count="count(*)",
                approval_pct=percent("count_if(aprovado)", "count(*)"),
                avg_ticket=mean("valor", precision=10),
                avg_installments=mean("parcelas", precision=11, scale=1),
            )
        )
        .selectExpr(
            f"{recode('forma_id', PAYMENT_METHODS)} AS method", "* EXCEPT (forma_id)"
        )
        .orderBy(desc("txn_count"), "method")
    )
