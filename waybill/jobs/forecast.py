"""Train and persist forecast models in the warehouse, and use them to score its orders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from waybill.forecasting.features import build_star_features
from waybill.forecasting.forecasts import FORECASTS
from waybill.forecasting.linear_model import LinearModel
from waybill.sources.scratch import materialize, create_local_dataframe
from waybill.warehouse import Warehouse


def train_forecast_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Fit one of the ``FORECASTS`` on all staged orders whose outcome is known.

    The model is saved to a new folder. Once it is fully written, the table ``<name>_model`` in the
    ``forecasts`` namespace is overwritten with a row pointing to that folder. Returns that row.
    """
    design = FORECASTS[name].design
    training_data = (
        build_star_features(warehouse.star())
        .select(*design.columns)
        .dropna(subset=design.label)
    )
    folder = f"{name}-{uuid.uuid4().hex[:12]}"
    LinearModel.fit(materialize(training_data), design, _model_path(warehouse, folder))
    pointer = create_local_dataframe(
        warehouse.spark, [(folder,)], "model_folder string"
    )
    warehouse.forecasts.replace(f"{name}_model", pointer)
    return pointer


def predict(warehouse: Warehouse, name: str) -> DataFrame:
    """Score the staged orders whose outcome is still unknown, and overwrite the table ``name``."""
    forecast = FORECASTS[name]
    (folder,) = warehouse.forecasts.read(f"{name}_model").first()
    model = LinearModel.load(warehouse.spark, _model_path(warehouse, folder))
    unlabeled = build_star_features(warehouse.star()).filter(
        f"{forecast.actual} IS NULL"
    )
    predictions = forecast.predict(model, unlabeled).select(
        "order_id", "order_status", forecast.output
    )
    warehouse.forecasts.replace(name, predictions)
    return warehouse.forecasts.read(name)


def _model_path(warehouse: Warehouse, folder: str) -> str:
    return f"{warehouse.root}/models/{folder}"
