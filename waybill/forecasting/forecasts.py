"""Definitions of the four forecasts, which run on the output of ``add_order_features``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.forecasting.features import DELIVERY_FEATURES, PURCHASE_FEATURES
from waybill.forecasting.linear_model import ModelSpec, LinearModel
from waybill.sources.scratch import materialize

DEFAULT_CUTOFF = date(2018, 5, 1)

# Encode mean distance alongside mean transit time so the model can distinguish a slow route
# from a long one.
_SPEED_TARGET_ENCODINGS = {
    "seller_id": ("log_processing",),
    "customer_state": ("log_transit", "log_distance"),
    "route": ("log_transit", "log_distance"),
}
_REVIEW_TARGET_ENCODINGS = {"seller_id": ("mean_score",), "category": ("mean_score",)}


@dataclass(frozen=True)
class Forecast:
    """A model spec, its ground-truth column and the transform from score to ``output``."""

    design: ModelSpec
    actual: str
    output: str
    from_score: Callable[[Column, LinearModel], Column] = lambda score, _: score

    def predict(self, model: LinearModel, orders_df: DataFrame) -> DataFrame:
        """Score the orders and add the prediction as the ``output`` column."""
        scored_df = model.score(orders_df)
        return scored_df.withColumn(
            self.output, self.from_score(F.col("score"), model)
        ).drop("score")

    def backtest(
        self, orders_df: DataFrame, model_dir: str, cutoff: date = DEFAULT_CUTOFF
    ) -> DataFrame:
        """Train on orders purchased before the cutoff and predict those on or after it.

        The model is saved to ``model_dir`` and reloaded for scoring. Return ``order_id``, the
        actual value and the prediction for each test order with a known outcome.
        """
        spec = self.design
        required_cols = dict.fromkeys(
            ["order_id", "purchased_at", self.actual, *spec.columns]
        )
        labeled_df = materialize(
            orders_df.select(*required_cols).dropna(subset=self.actual)
        )
        is_train = F.col("purchased_at").cast("date") < F.lit(cutoff.isoformat()).cast(
            "date"
        )
        LinearModel.fit(labeled_df.filter(is_train), spec, model_dir)
        model = LinearModel.load(orders_df.sparkSession, model_dir)
        predictions_df = self.predict(model, labeled_df.filter(~is_train))
        return predictions_df.select("order_id", self.actual, self.output)


def _log_to_days(log_days: Column) -> Column:
    return F.greatest(F.expm1(log_days), F.lit(0.0))


_DELIVERY_TIME_SPEC = ModelSpec(
    "log_delivery", PURCHASE_FEATURES, _SPEED_TARGET_ENCODINGS
)

# The back-transformed log-scale mean approximates the median, which minimizes absolute error.
DELIVERY_DAYS = Forecast(
    _DELIVERY_TIME_SPEC,
    "actual_delivery_days",
    "predicted_days",
    lambda score, _: _log_to_days(score),
)

# If underestimating costs 19 times as much per day as overestimating, the 95th percentile is optimal.
PROMISED_DAYS = Forecast(
    _DELIVERY_TIME_SPEC,
    "actual_delivery_days",
    "promised_days",
    lambda score, model: F.rint(_log_to_days(score + model.margin)).cast("int"),
)

LATE_DELIVERY = Forecast(
    ModelSpec(
        "arrived_late", PURCHASE_FEATURES, _SPEED_TARGET_ENCODINGS, logistic=True
    ),
    "arrived_late",
    "late_probability",
)

NEGATIVE_REVIEW = Forecast(
    ModelSpec(
        "is_negative",
        PURCHASE_FEATURES + DELIVERY_FEATURES,
        _REVIEW_TARGET_ENCODINGS,
        logistic=True,
    ),
    "is_negative",
    "negative_probability",
)

FORECASTS = {
    "delivery_days": DELIVERY_DAYS,
    "promised_days": PROMISED_DAYS,
    "late_delivery": LATE_DELIVERY,
    "negative_review": NEGATIVE_REVIEW,
}
