"""Incrementally update product ratings as reviews arrive and supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import ratio
from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import union_all
from shopwright.plans import facts
from shopwright.runtime import cached
from shopwright.schema.legacy import REVIEWS
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import open_stream
from shopwright.sources.upsert_table import RunningTotalsTable, UpsertTable
from shopwright.streaming.runner import run_stream

# Each review's contribution to its product's running totals.
_METRIC_EXPRS = {
    "review_count": "1",
    "points": "nota",
    "low_rating_count": f"int(nota <= {facts.LOW_RATING})",
}


def stream_product_ratings(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    files_per_trigger: int | None = None,
    every: str | None = None,
    min_reviews: int = facts.MIN_REVIEWS,
) -> DataFrame:
    """Maintain the latest review per customer and product, and return the product ratings.

    A newer review replaces the current one; a late-arriving older review does not.

    For each customer and product, Spark's state store holds the review count, rating sum and latest
    review time. These determine whether a review is the latest and, if there was exactly one
    previous review, its rating. Stored reviews are read only for pairs with several previous ones.
    Product totals are sums of deltas, so a micro-batch can update them without reading them.
    """
    output_folder = prepare_output_folder(spark, target, "review-stream", source)
    reviews_table = UpsertTable(
        output_folder / "reviews", REVIEWS.schema, facts.REVIEW_PAIR
    )
    totals_schema = ", ".join(
        f"{name} bigint" for name in ("produto_id", *_METRIC_EXPRS)
    )
    totals_table = RunningTotalsTable(
        output_folder / "tallies", totals_schema, ("produto_id",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_get_latest_reviews(batch_df)) as latest_df:
            single_previous_df = latest_df.filter("earlier = 1").selectExpr(
                "produto_id", "earlier_points AS nota"
            )
            lookup_keys_df = latest_df.filter("earlier > 1").select(*facts.REVIEW_PAIR)
            superseded_df = union_all(
                [
                    single_previous_df,
                    reviews_table.read(batch_id - 1, keys=lookup_keys_df),
                ]
            )
            upserted_df = reviews_table.upsert(batch_id, latest_df)
            totals_table.add(
                batch_id,
                _compute_rating_deltas(upserted_df, +1).unionByName(
                    _compute_rating_deltas(superseded_df, -1)
                ),
            )

    review_stream = open_stream(spark, source, REVIEWS.name, files_per_trigger)
    recency_expr = f"struct({', '.join(facts.REVIEW_KEY)})"
    history_aggs = aliased_columns(
        sent="count(*)", points="sum(nota)", newest=f"max({recency_expr})"
    )
    history_stream = review_stream.groupBy(*facts.REVIEW_PAIR).agg(*history_aggs)
    run_stream(
        union_all([review_stream, history_stream]), output_folder, process_batch, every
    )
    return (
        totals_table.read()
        .filter(f"review_count >= {min_reviews:d}")
        .selectExpr(
            "produto_id AS product_id",
            "review_count",
            f"{ratio('points', 'review_count', precision=12)} AS avg_rating",
            "low_rating_count",
        )
    )


def _get_latest_reviews(batch_df: DataFrame) -> DataFrame:
    """Return the batch's reviews that are now the latest for their customer and product.

    Each includes the count and rating sum of the pair's reviews from previous batches. ``batch_df``
    holds the batch's reviews plus one row per pair with running aggregates that include them.
    """
    sort_columns = dict.fromkeys((*facts.REVIEW_KEY, *REVIEWS.column_names))
    review_fields = ", ".join(
        column for column in sort_columns if column not in facts.REVIEW_PAIR
    )
    agg_exprs = aliased_columns(
        review=f"max(struct({review_fields})) FILTER (WHERE sent IS NULL)",
        newest="max(newest)",
        earlier="max(sent) - count_if(sent IS NULL)",
        earlier_points="max(points) - sum(nota)",
    )
    is_latest = " AND ".join(
        f"review.{name} <=> newest.{name}" for name in facts.REVIEW_KEY
    )
    pairs_df = batch_df.groupBy(*facts.REVIEW_PAIR).agg(*agg_exprs)
    return pairs_df.filter(is_latest).select(
        *facts.REVIEW_PAIR, "review.*", "earlier", "earlier_points"
    )


def _compute_rating_deltas(reviews_df: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        f"bigint({sign} * {expr}) AS {name}" for name, expr in _METRIC_EXPRS.items()
    )
    return reviews_df.selectExpr("produto_id", *delta_exprs)
