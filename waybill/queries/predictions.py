"""Forecast backtests: train on earlier orders, then compare with actuals for later orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.forecasting import forecasts
from waybill.forecasting.features import build_star_features
from waybill.plans.star import Star
from waybill.sources.scratch import allocate_scratch_folder


def _backtest(
    spark: SparkSession, folder: str, forecast: forecasts.Forecast
) -> DataFrame:
    features = build_star_features(Star.from_exports(spark, folder))
    return forecast.backtest(features, allocate_scratch_folder(spark, "model"))


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order's delivery days as of purchase time."""
    return _backtest(spark, folder, forecasts.DELIVERY_DAYS)


def promise_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the shortest delivery promise per order that gives about a 95% on-time rate."""
    return _backtest(spark, folder, forecasts.PROMISED_DAYS)


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order's probability of late delivery as of purchase time."""
    predictions = _backtest(spark, folder, forecasts.LATE_DELIVERY)
    return predictions.withColumnRenamed("arrived_late", "is_late")


def negative_review_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each order's probability of a one- or two-star review, given its delivery outcome."""
    return _backtest(spark, folder, forecasts.NEGATIVE_REVIEW)
