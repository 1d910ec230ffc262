"""Distribution of payment amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import month_start
from shopwright.functions.sql import is_in, aliased_columns
from shopwright.operators.sketches import group_by_salted_keys
from shopwright.schema.codes import PAYMENT_METHODS
from shopwright.schema.legacy import MONEY
from shopwright.sources.shop import Source, open_shop

# A KLL sketch of size k has a normalized rank error below 3 / k with 99% confidence.
_SKETCH_ITEMS = 3


def approx_ticket_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of approved payment amounts per month and payment method.

    A few outliers distort the mean payment; percentiles show what customers typically pay. Each is
    an observed amount whose normalized rank error is within ``1 / accuracy`` with high probability.
    """
    approved_df = open_shop(spark, source)["pagamento"].filter(
        f"aprovado AND dt_pagamento IS NOT NULL AND {is_in('forma_id', PAYMENT_METHODS)}"
    )
    sketch_expr = (
        f"kll_sketch_agg_bigint(bigint(valor * 100), {_SKETCH_ITEMS * accuracy:d})"
    )
    percentile_exprs = {
        f"p{pct}": f"CAST(kll_sketch_get_quantile_bigint(cents, {pct / 100}D) * 0.01 AS {MONEY})"
        for pct in (50, 90, 99)
    }
    return (
        group_by_salted_keys(
            approved_df,
            *aliased_columns(month=month_start("dt_pagamento"), method_id="forma_id"),
        )
        .agg(*aliased_columns(payments="count(*)", cents=sketch_expr))
        .groupBy("month", "method_id")
        .agg(
            *aliased_columns(
                payment_count="sum(payments)", cents="kll_merge_agg_bigint(cents)"
            )
        )
        .select(
            "month", "method_id", "payment_count", *aliased_columns(**percentile_exprs)
        )
    )
