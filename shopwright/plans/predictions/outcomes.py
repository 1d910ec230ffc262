"""Binary classification models for customer churn and payment approval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import subtract_days, days_between, subtract_months
from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.learning import evaluate_binary_classifier, fit_logistic
from shopwright.plans import facts
from shopwright.schema.codes import PAYMENT_METHODS
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_shop

HOLDOUT_DAYS = 90

_CHURN_FEATURES = (
    "ln(past_orders)",
    "log1p(recent_orders)",
    "log1p(idle_days / 30)",
    "log1p(known_days / 30)",
    # Expected orders during the inactive period, given the customer's historical order rate.
    "log1p(past_orders * idle_days / (known_days + 30))",
)

_PAYMENT_FEATURES = (
    *(f"forma_id = {method}" for method in PAYMENT_METHODS),
    "round(log1p(abs(valor)), 1)",
    "valor < 0",
    "least(greatest(parcelas, 1), 36)",
)


def predict_churn(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    months: int = facts.CHURN_MONTHS,
) -> DataFrame:
    """Predict each customer's probability of placing no order in the last ``months`` months.

    Scoring features use only orders before the cutoff, which is the start of that period. The
    model is trained one period earlier, with features as of ``2 * months`` months ago and labels
    from then until the cutoff, so no data after the cutoff leaks into training.
    """
    orders = open_shop(spark, source)["pedido"].filter("dt_pedido IS NOT NULL")
    cutoff = subtract_months(latest_time_literal(orders, "dt_pedido"), months)
    past_orders = orders.filter(f"dt_pedido < {cutoff}")
    train_df = _build_customer_histories(
        past_orders, subtract_months(cutoff, months), months
    )
    probability_expr = fit_logistic(train_df, _CHURN_FEATURES, "churned")
    predictions = _build_customer_histories(orders, cutoff, months).selectExpr(
        "customer_id",
        "past_orders",
        "churned",
        f"{probability_expr} AS churn_probability",
    )
    output = prepare_output_folder(spark, target, "churn-model", source)
    predictions = output.write("predictions", predictions)
    output.write(
        "quality",
        evaluate_binary_classifier(predictions, "churned", "churn_probability"),
    )
    return predictions


def predict_payment_approval(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict each holdout payment's approval probability from its method, amount and instalments.

    The model is trained on payments with a known outcome that are dated before the holdout period.
    """
    payments = open_shop(spark, source)["pagamento"]
    payments = payments.filter("dt_pagamento IS NOT NULL AND aprovado IS NOT NULL")
    cutoff = subtract_days(latest_time_literal(payments, "dt_pagamento"), holdout_days)
    train_df = payments.filter(f"dt_pagamento < {cutoff}")
    probability_expr = fit_logistic(train_df, _PAYMENT_FEATURES, "aprovado")
    predictions = payments.filter(f"dt_pagamento >= {cutoff}").selectExpr(
        "id_pagamento AS payment_id",
        "aprovado AS approved",
        f"{probability_expr} AS approval_probability",
    )
    output = prepare_output_folder(spark, target, "approval-model", source)
    predictions = output.write("predictions", predictions)
    output.write(
        "quality",
        evaluate_binary_classifier(predictions, "approved", "approval_probability"),
    )
    return predictions


def latest_time_literal(df: DataFrame, column: str) -> str:
    """Return a column's maximum timestamp as a SQL literal to enable Parquet predicate pushdown."""
    (max_timestamp,) = df.selectExpr(f"max({column})").first()
    return f"CAST({literal(max_timestamp)} AS timestamp_ntz)"


def _build_customer_histories(orders: DataFrame, cutoff: str, months: int) -> DataFrame:
    """Build customer features as of the cutoff, with a ``churned`` label for no orders since."""
    past_filter = f"FILTER (WHERE dt_pedido < {cutoff})"
    return (
        orders.groupBy(*aliased_columns(customer_id="cliente_id"))
        .agg(
            *aliased_columns(
                past_orders=f"count(*) {past_filter}",
                recent_orders=f"count_if(dt_pedido >= {subtract_months(cutoff, months)}) {past_filter}",
                idle_days=days_between(f"max(dt_pedido) {past_filter}", cutoff),
                known_days=days_between("min(dt_pedido)", cutoff),
                churned=f"max(dt_pedido) < {cutoff}",
            )
        )
        .filter("past_orders > 0")
    )
