"""Leave-one-out naive Bayes over sets of words.

The model consists only of counts, so a document is held out by subtracting its own counts. Each
document is classified by a model trained on all the others, using one pass to count and one to
score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.skew import lookup
from shopwright.runtime import materialize

# Sum log-likelihoods as fixed-point integers so the result does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
# Sentinel token appended to every document. Its per-label counts give the class prior.
_ALL_DOCUMENTS_TOKEN = "''"


def classify_leave_one_out(
    documents_df: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Return the most likely label (``suggestion``) and its posterior (``confidence``) per ``id``.

    ``documents_df`` is read twice. It has the columns ``id``, ``label`` (null if unknown) and
    ``words`` (an array of distinct non-empty strings). A document is omitted from the result if no
    other document is labeled. Cost grows with the number of labels, which should be modest.
    """
    alpha = literal(smoothing)
    tokens_df = documents_df.selectExpr(
        "id",
        "label AS own_label",
        "size(words) AS length",
        f"explode(array_append(words, {_ALL_DOCUMENTS_TOKEN})) AS word",
    )
    counts = tokens_df.filter("own_label IS NOT NULL").groupBy(
        "word", *aliased_columns(label="own_label")
    )
    counts = materialize(counts.agg(*aliased_columns(seen="count(*)")), "word-counts")
    word_counts_df = counts.groupBy("word").agg(
        *aliased_columns(sightings="collect_list(struct(label, seen))")
    )
    label_totals_df = counts.groupBy("label").agg(
        *aliased_columns(label_words=f"sum(IF(word = {_ALL_DOCUMENTS_TOKEN}, 0, seen))")
    )

    held_out = "int(label <=> own_label)"
    support_df = (
        lookup(tokens_df, word_counts_df, "word", "inner", spread_by="id")
        .selectExpr("id", "own_label", "length", "inline(sightings)")
        .filter(f"seen > {held_out}")
        .groupBy("id", "own_label", "length", "label")
        .agg(
            *aliased_columns(
                support=f"sum(bigint(log1p((seen - {held_out}) / {alpha}) * {_FIXED_POINT_SCALE}))"
            )
        )
    )
    vocab_size = tokens_df.selectExpr("count(DISTINCT word)").scalar()
    log_normalizer = (
        f"length * ln(label_words - {held_out} * length + {alpha} * vocabulary)"
    )
    softmax_denominator = "aggregate(scored, 0D, (so_far, one) -> so_far + exp(one.score - scored[0].score))"
    return (
        lookup(support_df, label_totals_df, "label", "inner", spread_by="id")
        .withColumn("vocabulary", vocab_size)
        .selectExpr(
            "id", "label", f"support / {_FIXED_POINT_SCALE} - {log_normalizer} AS score"
        )
        .groupBy("id")
        .agg(
            *aliased_columns(
                scored="sort_array(collect_list(struct(score, label)), false)"
            )
        )
        .selectExpr(
            "id",
            "scored[0].label AS suggestion",
            f"1 / {softmax_denominator} AS confidence",
        )
    )
