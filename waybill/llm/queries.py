"""Queries that run each corpus operator with production settings on a full table in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    secrets,
    tokens,
    toxicity,
)
from waybill.llm.columns import is_held_out
from waybill.llm.extraction.style_tree import extract_main_text
from waybill.llm.jaccard.join import find_jaccard_groups
from waybill.llm.neighbours.search import build_vector_index, find_nearest_neighbours
from waybill.sources.files import escape_glob_path

# Reference DuckDB SQL for ``near_duplicate_groups`` that compares every pair of documents.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 2], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = own.doc_id) AS n_shingles,
    (SELECT min(reached) FROM reach WHERE doc_id = own.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = own.doc_id) AS n_links
FROM documents AS own
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(escape_glob_path(f"{folder}/{name}.parquet"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return every license notice in the documents, with its position and coverage."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the secret findings for each document.

    Returns base finding counts by kind, a digest of the base spans, all spans, and counts of the
    ``live`` and ``example`` verdicts. Spans are formatted as ``kind:start:end``, ordered by start
    and then by detector, and joined with commas.
    """
    docs = read_table(spark, folder, "documents")
    kinds = [detector.kind for detector in secrets.DETECTORS]
    base_kinds = [detector.kind for detector in secrets.BASE_DETECTORS]
    detector_order = F.array_position(F.lit(kinds), F.col("kind"))
    finding = F.struct("start", detector_order.alias("order"), "kind", "end", "verdict")
    grouped = secrets.find_secrets(docs).groupBy("doc_id")
    findings_by_doc = grouped.agg(F.sort_array(F.collect_list(finding)).alias("found"))

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter(
            F.coalesce("found", F.array()), lambda x: x[field].isin(*values)
        )

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    all_docs = docs.select("doc_id").join(findings_by_doc, "doc_id", "left")
    return all_docs.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(filter_findings("kind", *kinds)).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_vector_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts and whether it fails a base rule or passes all rules."""
    evaluated = quality.apply_rules(read_table(spark, folder, "documents"))
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_suspect_windows",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with weights 1, 2, 3."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    mixed = mixing.compute_mix(sizes, mixing.assign_cyclic_weights(sizes))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_jaccard_groups(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack pieces into 2,048-token sequences and return their positions and token id checksums."""
    pieces = tokens.tokenize_documents(read_table(spark, folder, "documents"))
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(packing.repartition_pieces(with_checksums))
