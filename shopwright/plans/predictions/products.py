"""Models for product rating prediction and category classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import subtract_days
from shopwright.functions.sql import literal
from shopwright.functions.text import distinct_words
from shopwright.operators.learning import predict_by_offsets
from shopwright.operators.naive_bayes import classify_leave_one_out
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.plans.analytics import category_roots
from shopwright.plans.predictions.outcomes import HOLDOUT_DAYS, latest_time_literal
from shopwright.runtime import materialize
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_shop

_NEUTRAL_RATING = 3.0


def predict_ratings(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    damping: float = 3.0,
) -> DataFrame:
    """Predict the rating of each review in the holdout period from earlier reviews.

    Reviews are deduplicated to the latest dated one per customer and product. The prediction is
    the global mean rating plus product and customer bias terms.
    """
    dated_reviews = open_shop(spark, source)["avaliacao_produto"].filter(
        "dt_avaliacao IS NOT NULL"
    )
    reviews = materialize(
        facts.latest_reviews(dated_reviews.drop("comentario")), "reviews"
    )
    cutoff = subtract_days(latest_time_literal(reviews, "dt_avaliacao"), holdout_days)
    train_df = reviews.filter(f"dt_avaliacao < {cutoff}")
    holdout_df = reviews.filter(f"dt_avaliacao >= {cutoff}")
    (global_mean,) = train_df.selectExpr(
        f"coalesce(avg(nota), {literal(_NEUTRAL_RATING)})"
    ).first()
    predictions = predict_by_offsets(
        train_df,
        holdout_df,
        "nota",
        global_mean,
        ("produto_id", "cliente_id"),
        "id_avaliacao",
        damping,
    ).selectExpr(
        "id_avaliacao AS review_id",
        "cliente_id AS customer_id",
        "produto_id AS product_id",
        "nota AS rating",
        "least(greatest(prediction, 1), 5) AS predicted_rating",
    )

    output = prepare_output_folder(spark, target, "rating-model", source)
    predictions = output.write("predictions", predictions)
    metrics = predictions.selectExpr(
        "count(*) AS examples",
        "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
        f"sqrt(avg(pow({literal(global_mean)} - rating, 2))) AS rmse_of_mean",
    )
    output.write("quality", metrics)
    return predictions


def suggest_categories(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Suggest a root category for every product from the words in its name and description.

    This provides candidates for uncategorized products, which the category report excludes.
    Classification is leave-one-out, so a product's own label never leaks into its prediction and
    accuracy on categorized products is a valid evaluation metric.
    """
    shop = open_shop(spark, source)
    root_labels = category_roots(spark, shop).selectExpr(
        "category_id AS categoria_id", "root_id AS label"
    )
    words_expr = distinct_words("concat_ws(' ', nome_produto, descricao)")
    products = lookup(
        shop["produto"], root_labels, "categoria_id", spread_by="id_produto"
    )
    products = materialize(
        products.selectExpr("id_produto AS id", "label", f"{words_expr} AS words"),
        "words",
    )
    predictions = (
        products.join(classify_leave_one_out(products), "id", "left")
        .withColumn("only_label", products.selectExpr("min(label)").scalar())
        .selectExpr(
            "id AS product_id",
            "label AS root_id",
            "coalesce(suggestion, only_label) AS suggested_root_id",
            "coalesce(confidence, 0) AS confidence",
        )
    )

    output = prepare_output_folder(spark, target, "category-model", source)
    predictions = output.write("predictions", predictions)
    metric_exprs = (
        "count(root_id) AS examples",
        "avg(int(suggested_root_id = root_id)) AS accuracy",
    )
    output.write("quality", predictions.selectExpr(*metric_exprs))
    return predictions
