"""Small predictive models that are trained with shuffles and applied as plain expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.skew import lookup
from shopwright.runtime import inline_table, materialize

# Floating-point sums vary in their last bits with the order of rows. Rounding what was learnt
# keeps predictions the same from run to run.
_DIGITS = 6
_ROC_BINS = 10_000


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a logistic regression and return the probability of ``label`` as a SQL expression.

    ``features`` are non-null numeric expressions. Equal examples are merged into one with a
    weight, so with coarse features the iterations run over far fewer rows than the input has.
    Unless both outcomes occur, the result is the smoothed share of the label.
    """
    vector = f"array({', '.join(f'double({feature})' for feature in features)})"
    cells = examples.groupBy(
        *aliased_columns(features=vector, label=f"double({label})")
    )
    cells = materialize(
        cells.agg(*aliased_columns(weight="double(count(*))")), "examples"
    )
    sums = cells.selectExpr("sum(label * weight) AS positives", "sum(weight) AS seen")
    positives, seen = sums.fillna(0).first()
    if positives in (0.0, seen):
        return literal((positives + 1) / (seen + 2))

    learner = LogisticRegression(weightCol="weight", regParam=1 / seen, tol=1e-5)
    model = learner.fit(cells.withColumn("features", array_to_vector(col("features"))))
    terms = [
        f"{literal(round(float(weight), _DIGITS))} * double({feature})"
        for weight, feature in zip(
            [model.intercept, *model.coefficients], ["1", *features]
        )
    ]
    return f"1 / (1 + exp(-({' + '.join(terms)})))"


def evaluate_binary_classifier(
    scored: DataFrame, label: str, probability: str
) -> DataFrame:
    """One row: the ``examples``, the label's actual and predicted share, and the ROC area.

    The area is taken over ten thousand bins of probability, and is null unless both outcomes occur.
    """
    sums = aliased_columns(
        yes=f"count_if({label})", no=f"count_if(NOT {label})", sum=f"sum({probability})"
    )
    bins = scored.groupBy(
        *aliased_columns(bin=f"floor({probability} * {_ROC_BINS})")
    ).agg(*sums)
    positives = negatives = 0
    predicted = concordant = 0.0
    for _, yes, no, expected in sorted(bins.collect()):
        concordant += yes * (negatives + no / 2)
        positives = positives + yes
        negatives = negatives + no
        predicted = predicted + expected
    examples = positives + negatives
    shares = (positives / examples, predicted / examples) if examples else (None, None)
    area = concordant / (positives * negatives) if positives and negatives else None
    schema = (
        "examples bigint, actual_share double, predicted_share double, roc_area double"
    )
    return inline_table(scored.sparkSession, [(examples, *shares, area)], schema)


def predict_by_offsets(
    known: DataFrame,
    wanted: DataFrame,
    value: str,
    baseline: float,
    factors: Sequence[str],
    row_id: str,
    damping: float,
) -> DataFrame:
    """Add a ``prediction`` of ``value`` to the wanted rows: a baseline plus an offset per factor.

    Each factor's offsets are the mean of what the factors before it left unexplained, shrunk as if
    there were ``damping`` more rows without any. An unseen factor value has no offset.
    """
    start = f"{literal(baseline)} AS prediction"
    fitted = known.selectExpr("*", start)
    predicted = wanted.selectExpr("*", start)

    def shifted(
        rows: DataFrame, like: DataFrame, offsets: DataFrame, factor: str
    ) -> DataFrame:
        joined = lookup(rows, offsets, factor, spread_by=row_id, keys_from=like)
        return joined.selectExpr(
            *like.columns, "prediction + coalesce(shift, 0) AS prediction"
        )

    for factor in factors:
        shift = f"round(sum({value} - prediction) / (count(*) + {literal(damping)}), {_DIGITS})"
        offsets = materialize(
            fitted.groupBy(factor).agg(*aliased_columns(shift=shift)), "offsets"
        )
        predicted = shifted(predicted, wanted, offsets, factor)
        if factor != factors[-1]:
            fitted = shifted(fitted, known, offsets, factor)
    return predicted
