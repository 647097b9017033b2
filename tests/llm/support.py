"""Test helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.scratch import create_local_dataframe

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score kept start end key size copies copy lane gaps shingles nodes version notice rank"
    " vector weight toxic _rows"
).split()


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate ``count`` random words of three to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    extra_columns = [
        name for name in (*CONFLICTING_COLUMN_NAMES, "a.b") if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def assert_no_python_or_cross_joins(dfs: Iterable[DataFrame]) -> None:
    for df in dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
