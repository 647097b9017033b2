"""Estimate the additive effects of categorical factors, each controlling for the others.

This is ridge regression on one-hot encoded levels, solved exactly. The first factor is absorbed: it
may have any cardinality and is never collected. Its block of the normal equations is diagonal, so
it is eliminated by subtracting one outer product per level. The other factors' levels remain as the
unknowns of a dense system.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join, union_all
from waybill.operators.reshape import explode_records
from waybill.sources.scratch import materialize, create_local_dataframe

# Ridge penalty: an effect is shrunk as if its level had this many extra rows at the overall mean.
SHRINKAGE_ROWS = 10

# The reduced system is dense, so this many unknowns take 128 MB in each task.
MAX_UNKNOWNS = 4000

# A minimal penalty, just enough to give a rank-deficient system a unique solution.
_NO_SHRINKAGE = 1e-4
_ROWS_PER_PRODUCT = 1024

Level = tuple[str, str]


def fit_additive_effects(
    df: DataFrame,
    factors: Sequence[str],
    weight: Column,
    outcome: Column,
    shrinkage: float = SHRINKAGE_ROWS,
) -> DataFrame:
    """Return ``weight``, ``overall_mean`` and ``effect`` per ``factor`` and ``factor_level``.

    Each input row represents ``weight`` observations whose outcomes sum to ``outcome``. Levels
    must not be null. A level's effect is the sum of its residuals, after subtracting the overall
    mean and the other effects, divided by its observation count plus ``shrinkage``.
    """
    absorbed_factor, *dense_factors = factors
    cells = materialize(
        df.groupBy(*(F.col(factor).cast("string").alias(factor) for factor in factors))
        .agg(F.sum(weight).alias("_n"), F.sum(outcome).cast("double").alias("total"))
        .filter("_n > 0")
    )
    (mean,) = cells.agg(F.try_divide(F.sum("total"), F.sum("_n"))).first()
    overall_mean = F.lit(mean).cast("double")
    cells = cells.withColumn("excess", F.col("total") - overall_mean * F.col("_n"))
    fitted = _with_narrow_effects(
        cells, absorbed_factor, dense_factors, ["excess"], shrinkage
    )
    residual_sum = F.sum(F.col("excess") - F.col("_n") * _sum_effects(dense_factors, 0))

    def summarize_factor(factor: str) -> DataFrame:
        if factor == absorbed_factor:
            effect = residual_sum / (F.sum("_n") + shrinkage)
        else:
            effect = F.min(_sum_effects([factor], 0))
        return fitted.groupBy(
            F.lit(factor).alias("factor"), F.col(factor).alias("factor_level")
        ).agg(
            F.sum("_n").alias("weight"),
            overall_mean.alias("overall_mean"),
            effect.alias("effect"),
        )

    return union_all(map(summarize_factor, factors))


def compute_residuals(
    df: DataFrame, factors: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Replace each outcome column with its residual after removing the unpenalized factor effects.

    Factors must be non-null strings. The input is scanned several times.
    """
    absorbed_factor, *dense_factors = factors
    weighted = df.withColumn("_n", F.lit(1))
    fitted = _with_narrow_effects(
        weighted, absorbed_factor, dense_factors, outcomes, _NO_SHRINKAGE
    )
    residuals = {
        name: F.col(name) - _sum_effects(dense_factors, i)
        for i, name in enumerate(outcomes)
    }
    adjusted = fitted.withColumns(residuals)
    means = adjusted.groupBy(absorbed_factor).agg(
        *(F.avg(name).alias(f"_mean_{name}") for name in outcomes)
    )
    demeaned = {name: F.col(name) - F.col(f"_mean_{name}") for name in outcomes}
    return (
        skew_join(adjusted, means, absorbed_factor)
        .withColumns(demeaned)
        .select(*df.columns)
    )


def _sum_effects(factors: Sequence[str], outcome: int) -> Column:
    return sum(F.col(f"_effects_{factor}")[outcome] for factor in factors)


def _collect_levels(cells: DataFrame, factors: Sequence[str]) -> list[Level]:
    levels_df = cells.select(
        explode_records(*({"factor": f, "level": F.col(f)} for f in factors))
    ).distinct()
    levels = sorted(map(tuple, levels_df.limit(MAX_UNKNOWNS + 1).collect()))
    if len(levels) > MAX_UNKNOWNS:
        raise ValueError(
            f"{factors} have over {MAX_UNKNOWNS} levels; name the largest one first"
        )
    return levels


def _with_narrow_effects(
    cells: DataFrame,
    absorbed_factor: str,
    dense_factors: Sequence[str],
    outcomes: Sequence[str],
    shrinkage: float,
) -> DataFrame:
    """Add an array column for each of ``dense_factors``, with its level's effect per outcome."""
    levels = _collect_levels(cells, dense_factors)

    def join_level_values(
        values: Sequence[object], prefix: str, data_type: str
    ) -> DataFrame:
        joined = cells
        for factor in dense_factors:
            lookup_rows = [
                (level, v)
                for (f, level), v in zip(levels, values, strict=True)
                if f == factor
            ]
            schema = f"{factor} string, {prefix}{factor} {data_type}"
            lookup = create_local_dataframe(cells.sparkSession, lookup_rows, schema)
            joined = joined.join(F.broadcast(lookup), factor)
        return joined

    def make_sparse_entry(index: Column, value: Column) -> Column:
        return F.struct(index.alias("slot"), value.cast("double").alias("value"))

    level_indices = F.array(*(f"_slot_{factor}" for factor in dense_factors))
    indexed = join_level_values(range(len(levels)), "_slot_", "int")
    sums = [F.sum(name).cast("double").alias(name) for name in ("_n", *outcomes)]
    combinations = indexed.groupBy(level_indices.alias("slots")).agg(*sums)
    indicators = F.transform("slots", lambda index: make_sparse_entry(index, F.lit(1)))
    base_terms = combinations.select(indicators.alias("entries"), "_n", *outcomes)
    # The explode below repeats each cell once per dense factor, hence the division.
    scale = -1 / (F.sum("_n") / len(dense_factors) + shrinkage)
    correction_terms = (
        indexed.withColumn("slot", F.explode(level_indices))
        .groupBy(absorbed_factor, "slot")
        .agg(*sums)
        .groupBy(absorbed_factor)
        .agg(
            F.collect_list(make_sparse_entry(F.col("slot"), F.col("_n"))),
            scale,
            *(scale * F.sum(name) / len(dense_factors) for name in outcomes),
        )
        .drop(absorbed_factor)
    )
    size = len(levels)
    gram, targets = np.hsplit(
        _build_normal_equations(base_terms.union(correction_terms), size), [size]
    )
    effects = np.linalg.solve(gram + shrinkage * np.eye(size), targets)
    return join_level_values(effects.tolist(), "_effects_", "array<double>")


def _build_normal_equations(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum ``[weight * v v', v targets']`` over rows of (sparse vector ``v``, weight, targets)."""
    shape = (size, size + len(vectors.columns) - 2)
    chunk_size = _ROWS_PER_PRODUCT

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros(shape)
        for chunk in (
            b.slice(start, chunk_size)
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            entries, weights, *targets = chunk.columns
            level_indices, values = (
                field.to_numpy() for field in entries.flatten().flatten()
            )
            dense = np.zeros((len(chunk), size))
            dense[
                np.arange(len(chunk)).repeat(entries.value_lengths()), level_indices
            ] = values
            system += dense.T @ np.column_stack(
                [dense * weights.to_numpy()[:, None], *targets]
            )
        nonzero_indices = np.flatnonzero(system)
        yield pa.record_batch(
            [nonzero_indices, system.flat[nonzero_indices]], names=["place", "amount"]
        )

    partial_sums = vectors.mapInArrow(accumulate, "place bigint, amount double")
    totals = partial_sums.groupBy("place").sum("amount")
    flat_indices, sums = (column.to_numpy() for column in totals.toArrow().columns)
    system = np.zeros(shape)
    system.flat[flat_indices] = sums
    return system
