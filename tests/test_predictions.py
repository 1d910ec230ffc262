"""Test model quality on holdout data and check that holdout labels do not leak into training."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, upper

from shopwright.plans import predictions
from tests.support import (
    to_multiset,
    connect_duckdb,
    collect_rows,
    read_stored_table,
    table,
)


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean(np.sign(differences)) + 1) / 2


def get_max_value(df, column: str):
    return df.agg(F.max(column)).first()[0]


@pytest.mark.parametrize(
    ("predict", "least_area", "calibration"),
    [
        (predictions.predict_churn, 0.75, 0.1),
        (predictions.predict_payment_approval, 0.65, 0.05),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample, target, predict, least_area, calibration
):
    *_, labels, scores = map(
        np.array, zip(*collect_rows(predict(spark, sample, target)))
    )
    assert len(labels) >= 500
    assert roc_auc(labels, scores) >= least_area
    assert abs(scores.mean() - labels.mean()) <= calibration
    (metrics,) = collect_rows(read_stored_table(spark, target, "quality"))
    assert metrics == pytest.approx(
        (len(labels), labels.mean(), scores.mean(), roc_auc(labels, scores)), abs=1e-3
    )


def test_rating_rmse_beats_mean_baseline(spark, sample, target):
    *_, ratings, predicted = map(
        np.array, zip(*collect_rows(predictions.predict_ratings(spark, sample, target)))
    )
    (metrics,) = read_stored_table(spark, target, "quality").collect()
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean((ratings - predicted) ** 2)))
    assert metrics.examples >= 500
    assert metrics.rmse <= 0.95 * min(metrics.rmse_of_mean, ratings.std())


def test_category_suggestions_meet_accuracy_and_confidence_auc_thresholds(
    spark, sample, target
):
    labeled_df = predictions.suggest_categories(spark, sample, target).filter(
        "root_id IS NOT NULL"
    )
    is_correct, confidence = map(
        np.array,
        zip(
            *labeled_df.selectExpr(
                "root_id = suggested_root_id", "confidence"
            ).collect()
        ),
    )
    assert is_correct.mean() >= 0.6
    assert roc_auc(is_correct, confidence) > 0.7
    assert collect_rows(read_stored_table(spark, target, "quality")) == [
        (len(is_correct), pytest.approx(is_correct.mean()))
    ]


@pytest.mark.parametrize(
    ("predict", "bounds", "expected_rows"),
    [
        (
            predictions.predict_churn,
            (0, 1),
            """SELECT cliente_id, count(*) FILTER (dt_pedido < cutoff) AS past,
                      bool_and(dt_pedido < cutoff)
               FROM (SELECT *, max(dt_pedido) OVER () - INTERVAL 6 MONTH AS cutoff FROM pedido)
               GROUP BY ALL HAVING past > 0""",
        ),
        (
            predictions.predict_payment_approval,
            (0, 1),
            """SELECT id_pagamento, aprovado FROM pagamento WHERE aprovado IS NOT NULL
               QUALIFY dt_pagamento >= max(dt_pagamento) OVER () - INTERVAL 90 DAY""",
        ),
        (
            predictions.predict_ratings,
            (1, 5),
            """SELECT id_avaliacao, cliente_id, produto_id, nota FROM avaliacao_produto
               QUALIFY dt_avaliacao >= max(dt_avaliacao) OVER () - INTERVAL 90 DAY
                   AND row_number() OVER (PARTITION BY cliente_id, produto_id
                                          ORDER BY dt_avaliacao DESC, id_avaliacao DESC) = 1""",
        ),
    ],
    ids=["churn", "approval", "ratings"],
)
@pytest.mark.parametrize("which", ["messy", "empty"])
def test_every_holdout_row_gets_a_prediction_in_range(
    spark, request, which, predict, bounds, expected_rows
):
    source = request.getfixturevalue(which)
    rows = collect_rows(predict(spark, source))
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        connect_duckdb(source).sql(expected_rows).fetchall()
    )
    assert all(bounds[0] <= row[-1] <= bounds[1] for row in rows)


def test_predictions_fall_back_to_defaults_without_training_data(spark, shop):
    source = shop(
        pedido=table("id_pedido dt_pedido", (1, "2024-01-01"), (2, "2024-08-01")),
        pagamento=table("id_pagamento dt_pagamento aprovado", (1, "2024-01-01", True)),
        avaliacao_produto=table("id_avaliacao dt_avaliacao", (1, "2024-01-01")),
    )
    assert collect_rows(predictions.predict_churn(spark, source)) == [
        (1, 1, False, 0.5)
    ]
    assert collect_rows(predictions.predict_payment_approval(spark, source)) == [
        (1, True, 0.5)
    ]
    assert collect_rows(
        predictions.predict_ratings(spark, source), "predicted_rating"
    ) == [(3.0,)]


@pytest.mark.parametrize(
    ("predict", "name", "time", "days", "column", "changed"),
    [
        (predictions.predict_churn, "pedido", "dt_pedido", 180, "cliente_id", "1L"),
        (
            predictions.predict_payment_approval,
            "pagamento",
            "dt_pagamento",
            80,
            "aprovado",
            "NOT aprovado",
        ),
        (
            predictions.predict_ratings,
            "avaliacao_produto",
            "dt_avaliacao",
            90,
            "nota",
            "1S",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample, predict, name, time, days, column, changed
):
    df = read_stored_table(spark, sample, name)
    cutoff = get_max_value(df, time) - timedelta(days=days)
    modified_df = df.withColumn(
        column, expr(f"IF({time} >= TIMESTAMP_NTZ '{cutoff}', {changed}, {column})")
    )
    before = collect_rows(predict(spark, sample))
    after = collect_rows(predict(spark, {name: modified_df.repartition(5)}))
    assert to_multiset(before) != to_multiset(after)
    assert {row[0]: row[-1] for row in before} == {row[0]: row[-1] for row in after}


def test_category_suggestion_ignores_own_label_and_text_case(spark, sample):
    tables = {
        name: read_stored_table(spark, sample, name)
        for name in ("produto", "categoria")
    }
    modified_df = tables["produto"].withColumns(
        {
            "categoria_id": expr("IF(id_produto = 3, NULL, categoria_id)"),
            "descricao": upper("descricao"),
        }
    )
    before = (
        predictions.suggest_categories(spark, tables).filter("product_id = 3").first()
    )
    after = (
        predictions.suggest_categories(spark, tables | {"produto": modified_df})
        .filter("product_id = 3")
        .first()
    )
    assert before.root_id is not None
    assert after.root_id is None
    assert before[2:] == after[2:]


def test_every_product_gets_an_observed_category_even_without_text(spark, messy, shop):
    single_category_source = shop(
        categoria=table("cat_id", (8,)),
        produto=table("id_produto categoria_id", (1, 8), (2, None)),
    )
    for source in (messy, single_category_source):
        rows = predictions.suggest_categories(spark, source).collect()
        assert len(rows) == read_stored_table(spark, source, "produto").count()
        assert {row.suggested_root_id for row in rows} <= {
            row.root_id for row in rows
        } - {None}
        assert all(0 <= row.confidence <= 1 for row in rows)
