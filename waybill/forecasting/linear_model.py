"""Linear and logistic regression on numeric and target-encoded categorical features.

A target encoding is the mean of a target over the training rows of a level, such as a seller,
smoothed toward the global mean. The statistics are stored in a table and joined in, so cardinality
is unlimited. Unseen levels fall back to the global mean.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join
from waybill.operators.reshape import explode_records
from waybill.sources.files import StoragePath, escape_glob_path
from waybill.sources.scratch import materialize

PRIOR_ROWS = 8
REG_PARAM = 1e-3
MARGIN_QUANTILE = 0.95

_PARAMETERS_FILE = "model.json"
_TARGET_STATS_DIR = "track_records"


@dataclass(frozen=True)
class ModelSpec:
    """A model's label and features. ``track_records`` maps categorical columns to encoding targets."""

    label: str
    features: Sequence[str]
    track_records: Mapping[str, Sequence[str]]
    logistic: bool = False

    @property
    def outcomes(self) -> list[str]:
        return sorted(
            {target for targets in self.track_records.values() for target in targets}
        )

    @property
    def numbers(self) -> list[str]:
        return list(dict.fromkeys([self.label, *self.features, *self.outcomes]))

    @property
    def columns(self) -> list[str]:
        """All columns required for training."""
        return [*self.numbers, *self.track_records]


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic regression model persisted in ``folder``.

    ``ranges`` holds the training min, mean and max of each numeric column. ``margin`` is the offset
    to add to a linear score to cover ``MARGIN_QUANTILE`` of the training labels.
    """

    folder: str
    design: ModelSpec
    ranges: Mapping[str, Sequence[float]]
    intercept: float = 0.0
    coefficients: Sequence[float] = field(default_factory=list)
    margin: float = 0.0

    @classmethod
    def fit(cls, train_df: DataFrame, spec: ModelSpec, model_dir: str) -> LinearModel:
        """Train on the labeled rows and save the model to a new directory."""
        train_df = train_df.dropna(subset=spec.label)
        numeric_cols = spec.numbers
        range_exprs = (
            F.array(*(F.zeroifnull(agg_fn(c)) for agg_fn in (F.min, F.avg, F.max)))
            for c in numeric_cols
        )
        row_count, *ranges = train_df.agg(F.count("*"), *range_exprs).first()
        model = cls(model_dir, spec, dict(zip(numeric_cols, ranges, strict=True)))
        _compute_target_stats(train_df, spec).write.parquet(
            f"{model_dir}/{_TARGET_STATS_DIR}"
        )

        min_value, mean, max_value = model.ranges[spec.label]
        if min_value < max_value:
            model = model._trained(train_df)
        elif spec.logistic:
            model = replace(
                model,
                intercept=math.log(
                    (mean * row_count + 1) / ((1 - mean) * row_count + 1)
                ),
            )
        else:
            model = replace(model, intercept=mean)
        # Write the parameters file last so it also serves as a completion marker.
        params_path = StoragePath(
            train_df.sparkSession, f"{model_dir}/{_PARAMETERS_FILE}"
        )
        params_path.create_text(json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        params = json.loads(
            StoragePath(spark, f"{model_dir}/{_PARAMETERS_FILE}").read_text()
        )
        return cls(
            **{**params, "folder": model_dir, "design": ModelSpec(**params["design"])}
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``score`` column with the predicted value or probability."""
        joined_df, features = self._inputs(df, own_outcomes=False)
        linear_predictor = self._linear(features)
        score = (
            1 / (1 + F.exp(-linear_predictor))
            if self.design.logistic
            else linear_predictor
        )
        return joined_df.select(*df.columns, score.alias("score"))

    def _linear(self, features: Sequence[Column]) -> Column:
        terms = (
            value * weight
            for value, weight in zip(features, self.coefficients, strict=False)
        )
        return sum(terms, F.lit(self.intercept))

    def _trained(self, train_df: DataFrame) -> LinearModel:
        joined_df, features = self._inputs(train_df, own_outcomes=True)
        label = F.col(self.design.label).cast("double").alias("label")
        examples_df = materialize(
            joined_df.select(label, F.array(*features).alias("inputs"))
        )
        # Leave-one-out encoding still leaks a small amount of the target for frequent levels.
        # Regularize the unstandardized features so the fit doesn't amplify that leakage.
        reg_params = {"regParam": REG_PARAM, "standardization": False}
        estimator = (
            LogisticRegression(**reg_params, tol=1e-4)
            if self.design.logistic
            else LinearRegression(**reg_params, solver="normal")
        )
        spark_model = estimator.fit(
            examples_df.withColumn("features", array_to_vector("inputs"))
        )
        coefficients = spark_model.coefficients.toArray().tolist()
        model = replace(
            self, intercept=spark_model.intercept, coefficients=coefficients
        )
        if self.design.logistic:
            return model
        residual = F.col("label") - model._linear(
            [F.col("inputs")[i] for i in range(len(features))]
        )
        (margin,) = examples_df.agg(
            F.percentile_approx(residual, MARGIN_QUANTILE)
        ).first()
        return replace(model, margin=margin)

    def _inputs(
        self, df: DataFrame, own_outcomes: bool
    ) -> tuple[DataFrame, list[Column]]:
        """Join the target statistics and return the joined DataFrame and zero-centered features.

        Set ``own_outcomes`` when the rows were used to compute the statistics. Each row's own
        target is then subtracted (leave-one-out encoding) to prevent target leakage.
        """
        features = []
        for name in self.design.features:
            min_value, mean, max_value = map(F.lit, self.ranges[name])
            features.append(
                F.least(F.greatest(F.coalesce(name, mean), min_value), max_value) - mean
            )

        stats_schema = ", ".join(
            f"rows_{target} bigint, sum_{target} double"
            for target in self.design.outcomes
        )
        reader = df.sparkSession.read.schema(
            f"category string, level string, {stats_schema}"
        )
        stats_df = reader.parquet(
            escape_glob_path(f"{self.folder}/{_TARGET_STATS_DIR}")
        )
        for category, targets in self.design.track_records.items():
            stats_col = f"_record_{category}"
            levels_df = stats_df.filter(F.col("category") == category)
            lookup_df = levels_df.select("level", F.struct("*")).toDF(
                category, stats_col
            )
            df = skew_join(df, lookup_df, category, "left")
            for name in targets:
                target_count = F.col(stats_col)[f"rows_{name}"]
                target_sum = F.col(stats_col)[f"sum_{name}"]
                if own_outcomes:
                    target_count -= F.col(name).isNotNull().cast("int")
                    target_sum -= F.zeroifnull(name)
                _, mean, _ = self.ranges[name]
                features.append(
                    F.zeroifnull(
                        (target_sum - target_count * mean) / (target_count + PRIOR_ROWS)
                    )
                )
        return df, features


def _compute_target_stats(train_df: DataFrame, spec: ModelSpec) -> DataFrame:
    levels = explode_records(
        *({"category": name, "level": F.col(name)} for name in spec.track_records)
    )
    return (
        train_df.select(levels, *spec.outcomes)
        .groupBy("category", "level")
        .agg(
            *(F.count(name).alias(f"rows_{name}") for name in spec.outcomes),
            *(
                F.sum(name).cast("double").alias(f"sum_{name}")
                for name in spec.outcomes
            ),
        )
    )
