"""Tests that forecasts outperform naive baselines on held-out orders without data leakage."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.odd_exports import generate_dirty_rows
from tests.support import assert_same_rows, run_named_query, write_exports
from waybill.forecasting.linear_model import ModelSpec, LinearModel
from waybill.model import exports
from waybill.queries import predictions

CUTOFF = datetime(2018, 5, 1)

# Maps each forecast to the label column that must be non-null for an order to be evaluated.
LABEL_COLUMNS = {
    predictions.delivery_days_model: "actual_delivery_days",
    predictions.promise_days_model: "actual_delivery_days",
    predictions.late_delivery_risk: "delivery_variance_days",
    predictions.negative_review_risk: "min_score",
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def marketplace(request, data_dir) -> str:
    return str(data_dir / request.param)


def _get_training_delivery_days(folder: str) -> pd.Series:
    orders = run_named_query("order_summary", folder)
    return orders[orders.purchased_at < CUTOFF].actual_delivery_days.dropna()


def _compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_delivery_days_model_outperforms_median_baseline(spark, marketplace):
    result = predictions.delivery_days_model(spark, marketplace).toPandas()
    actual = result.actual_delivery_days
    baseline_mae = (
        (actual - _get_training_delivery_days(marketplace).median()).abs().mean()
    )

    assert (actual - result.predicted_days).abs().mean() <= 0.9 * baseline_mae


def test_promise_days_model_meets_coverage_and_outperforms_constant_baseline(
    spark, marketplace
):
    result = predictions.promise_days_model(spark, marketplace).toPandas()

    def compute_quantile_loss(promised_days) -> float:
        slack_days = promised_days - result.actual_delivery_days
        return np.where(slack_days < 0, -19 * slack_days, slack_days).sum()

    assert 0.91 <= (result.actual_delivery_days <= result.promised_days).mean() <= 0.99
    assert compute_quantile_loss(result.promised_days) < compute_quantile_loss(
        _get_training_delivery_days(marketplace).quantile(0.95)
    )


@pytest.mark.parametrize(
    ("query", "with_many_rows"),
    [(predictions.late_delivery_risk, 0.70), (predictions.negative_review_risk, 0.68)],
)
def test_risk_scores_are_calibrated_and_meet_auc_threshold(
    spark, marketplace, query, with_many_rows
):
    result = query(spark, marketplace).toPandas()
    labels = result.iloc[:, 1]
    scores = result.iloc[:, 2]

    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    min_auc = with_many_rows if len(result) >= 5000 else 0.62
    assert _compute_roc_auc(labels, scores) >= min_auc


@pytest.mark.parametrize("query", LABEL_COLUMNS)
@pytest.mark.parametrize("name", ["odd", "empty"])
def test_every_holdout_order_has_valid_prediction(spark, request, name, query):
    folder = request.getfixturevalue(name)
    orders = run_named_query("order_summary", folder).dropna(
        subset=["purchased_at", LABEL_COLUMNS[query]]
    )
    result = query(spark, folder).toPandas()

    assert sorted(result.order_id) == sorted(
        orders[orders.purchased_at >= CUTOFF].order_id
    )
    upper_bound = (
        1 if result.columns[2].endswith("probability") else np.finfo(float).max
    )
    assert result.iloc[:, 2].between(0, upper_bound).all()


@pytest.mark.parametrize(
    "query", [predictions.delivery_days_model, predictions.late_delivery_risk]
)
def test_future_milestones_do_not_leak_into_purchase_time_forecast(
    spark, odd, tmp_path, query
):
    before = query(spark, odd).collect()
    holdout_ids = {row.order_id for row in before}
    rows = generate_dirty_rows()
    for order in rows[exports.ORDERS]:
        if order["order_id"].strip() in holdout_ids:
            order |= dict.fromkeys(exports.MILESTONE_COLUMNS[1:4], "2019-06-01")
            order["order_status"] = "delivered"

    after = query(spark, write_exports(tmp_path, rows)).collect()

    assert {row[0]: row[2] for row in after} == pytest.approx(
        {r[0]: r[2] for r in before}, 1e-4
    )


def test_holdout_reviews_do_not_leak_into_review_forecast(spark, odd, tmp_path):
    before = predictions.negative_review_risk(spark, odd).collect()
    holdout_ids = {row.order_id for row in before}
    rows = generate_dirty_rows()
    for review in rows[exports.ORDER_REVIEWS]:
        if review["order_id"].strip() in holdout_ids:
            review["review_score"] = 1

    after = predictions.negative_review_risk(
        spark, write_exports(tmp_path, rows)
    ).collect()

    assert {row[0]: row[2] for row in after} == pytest.approx(
        {r[0]: r[2] for r in before}, 1e-4
    )


def test_saved_model_recovers_slope_and_categorical_effect(spark, tmp_path):
    train_df = spark.range(3000).selectExpr(
        "id % 10 AS x",
        "if(id % 3 = 0, 'slow', 'fast') AS shop",
        "2 * x + 5 * int(id % 3 = 0) AS y",
    )
    fitted_model = LinearModel.fit(
        train_df, ModelSpec("y", ["x"], {"shop": ["y"]}), str(tmp_path / "model")
    )
    loaded_model = LinearModel.load(spark, str(tmp_path / "model"))
    test_df = spark.createDataFrame(
        [(0, 3, "slow"), (1, 3, "fast"), (2, None, "unseen"), (3, 10**9, None)],
        "id int, x bigint, shop string",
    )

    assert_same_rows(loaded_model.score(test_df), fitted_model.score(test_df))
    scores = [row.score for row in loaded_model.score(test_df).orderBy("id").collect()]
    assert scores == pytest.approx([11, 6, 9 + 5 / 3, 18 + 5 / 3], abs=0.05)


@pytest.mark.parametrize("logistic", [False, True])
def test_single_level_category_does_not_leak_label(spark, tmp_path, logistic):
    train_df = spark.range(4000).selectExpr(
        "id % 2 AS x", "'only' AS shop", "int(id div 2 % 10 < 2 + 5 * x) AS y"
    )
    spec = ModelSpec("y", ["x"], {"shop": ["y"]}, logistic)
    model = LinearModel.fit(train_df, spec, str(tmp_path / "model"))

    scored_rows = model.score(train_df.drop("y").distinct()).orderBy("x").collect()
    assert [row.score for row in scored_rows] == pytest.approx([0.2, 0.7], abs=0.02)


@pytest.mark.parametrize(("size", "expected"), [(0, 0.5), (8, 0.1)])
def test_risk_score_is_constant_for_empty_or_single_class_training_data(
    spark, tmp_path, size, expected
):
    train_df = spark.range(size).selectExpr("id AS x", "'a' AS shop", "0 AS y")
    spec = ModelSpec("y", ["x"], {"shop": ["y"]}, logistic=True)
    model = LinearModel.fit(train_df, spec, str(tmp_path / "model"))

    scored_df = model.score(spark.sql("SELECT 3 AS x, 'a' AS shop"))
    assert scored_df.first().score == pytest.approx(expected)
