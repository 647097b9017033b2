"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import language, mixing, packing, secrets
from waybill.llm.columns import is_held_out
from waybill.llm.jaccard.join import find_jaccard_groups, deduplicate_by_group
from waybill.llm.queries import read_table
from waybill.sources.scratch import materialize, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the corpus languages with probability above 0.5."""
    model = language.train_language_model(docs.filter(~is_held_out()))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return deduplicate_by_group(docs, find_jaccard_groups(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied examples, and recompute ``n_chars`` if present."""
    redacted_df = secrets.redact(
        docs, secrets.find_secrets(docs).filter("verdict != 'example'")
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights of 1, 2, 3. Copies keep their IDs."""
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.replicate_documents(
        docs, mixing.compute_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token IDs, to a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs
