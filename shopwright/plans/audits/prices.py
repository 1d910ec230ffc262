"""Reconstruct price history from order line prices, since the shop does not store it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.operators.skew import lookup
from shopwright.operators.timelines import Timelines
from shopwright.runtime import materialize
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Shop, Source, open_shop


def rebuild_price_history(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    min_run: int = 3,
) -> DataFrame:
    """Write each product's ``price_history`` and compare every dated sale against it.

    A price takes effect when it appears on ``min_run`` consecutive lines of a product, sorted by
    order time and then ID; shorter runs are treated as discounts or errors. It is valid from the
    first of those lines until the next price takes effect. If two prices take effect at the same
    timestamp, the earlier one gets a zero-length period.

    Each line of a dated order, regardless of status, is as-of joined to its price period.
    ``revenue_gap`` is the additional revenue the line would have earned at that price. The period
    and gap are null before the product's first period. A rerun overwrites the history.
    """
    if min_run < 1:
        raise ValueError("a run has at least one line")
    output_folder = prepare_output_folder(spark, target, "price-history", source)
    sales = materialize(_dated_sales(open_shop(spark, source)), "sales")
    timelines = Timelines(sales, "product_id", "sold_at", "item_id")
    history = output_folder.write(
        "price_history", _build_price_periods(sales.drop("units"), timelines, min_run)
    )
    non_empty_periods = history.filter("valid_to IS DISTINCT FROM valid_from")
    return timelines.as_of(
        sales, non_empty_periods.selectExpr("*", "valid_from AS sold_at")
    ).selectExpr(
        "item_id",
        "product_id",
        "sold_at",
        "unit_price",
        "price AS prevailing_price",
        "valid_from",
        "valid_to",
        "CAST(units * (price - unit_price) AS decimal(38, 2)) AS revenue_gap",
    )


def _dated_sales(shop: Shop) -> DataFrame:
    order_dates = (
        shop["pedido"]
        .selectExpr("id_pedido AS pedido_id", "dt_pedido AS sold_at")
        .dropna()
    )
    return lookup(
        shop["item_pedido"], order_dates, "pedido_id", "inner", spread_by="id_item"
    ).selectExpr(
        "id_item AS item_id",
        "produto_id AS product_id",
        "sold_at",
        "preco_unitario AS unit_price",
        "quantidade AS units",
    )


def _build_price_periods(
    sales: DataFrame, timelines: Timelines, min_run: int
) -> DataFrame:
    def find_run_starts(df: DataFrame, min_length: int) -> DataFrame:
        """Return the first row of each run of at least ``min_length`` rows with the same price."""
        lead_offsets = {f"ahead_{offset}": offset for offset in range(1, min_length)}
        conditions = [
            "NOT before <=> unit_price",
            *(f"{name} = unit_price" for name in lead_offsets),
        ]
        lag_lead_df = timelines.with_neighbours(
            df, "unit_price", before=-1, **lead_offsets
        )
        return materialize(
            lag_lead_df.filter(" AND ".join(conditions)).select(*df.columns), "runs"
        )

    price_changes = find_run_starts(find_run_starts(sales, min_run), 1)
    return timelines.with_neighbours(price_changes, "sold_at", valid_to=1).selectExpr(
        "product_id",
        "unit_price AS price",
        "sold_at AS valid_from",
        "valid_to",
        "item_id AS first_item_id",
    )
