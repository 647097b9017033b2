"""Secret scans that judge each candidate by who holds it, in built-in functions only.

A value that many owners hold is an example copied from some manual. One that a single owner holds,
and that looks random, is probably a working credential. Values leave the scan only as hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.columns import let, matches, get_unused_column_name, text_or_empty
from waybill.operators.joins import lookup_join, skew_join
from waybill.sources.scratch import materialize

EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 10


@dataclass(frozen=True)
class SecretDetector:
    """A pattern whose ``group`` is a candidate value if it has at least ``min_length`` characters.

    The value looks live from ``live_bits`` of entropy per character. A ``base`` detector reports
    every candidate; the others only those that look live and are no examples.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    live_bits: float = 2.5
    base: bool = False


BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
        base=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretDetector("hex", r"[0-9a-f]{24,}", base=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    SecretDetector(
        "vendor",
        r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
        live_bits=3.5,
    ),
    SecretDetector(
        "web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", live_bits=4
    ),
    SecretDetector(
        "url_password", r"://[^\s:/@]++:([^\s:/@]++)@", min_length=6, group=1
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w+/=\s]+)",
        40,
        1,
        live_bits=4,
    ),
    SecretDetector("opaque", r"[A-Za-z0-9+/]{32,}={0,2}", live_bits=4.3),
)


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    detectors: Sequence[SecretDetector] = DETECTORS,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """One row per finding, with the corpus-wide spread of its value and a ``verdict``.

    The columns are ``doc_id``, ``kind``, ``start`` and ``end`` (of the whole match, in code points
    from 0, end excluded), ``value_hash``, ``n_owners``, ``n_repositories`` and ``verdict``:

    - ``example``: held by ``example_owners`` owners in ``example_repositories`` repositories;
    - ``weak``: otherwise, too regular to have been generated;
    - ``live``: otherwise, held by one owner;
    - ``shared``: held by a few owners, as when a leak is forked.

    A null text is empty, and null is one more owner or repository. A repeated row counts once.
    Rows without an id count towards the spread, and their findings have a null id.
    """
    found = materialize(_find_candidates(docs, owner, repository, detectors))
    per_owner = found.groupBy("value_hash", "owner").agg(
        F.count_distinct(F.struct("repository")).alias("repositories")
    )
    spread = per_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories")
    )
    owners = F.col("n_owners")
    repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (owners >= example_owners) & (repositories >= example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "weak")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    places = found.drop("owner", "repository").distinct()
    judged = skew_join(places, spread, "value_hash").withColumn("verdict", verdict)
    is_base = F.col("kind").isin(
        [detector.kind for detector in detectors if detector.base]
    )
    return judged.filter(is_base | F.col("verdict").isin("live", "shared")).select(
        "doc_id",
        "kind",
        "start",
        "end",
        "value_hash",
        "n_owners",
        "n_repositories",
        "verdict",
    )


def redact(docs: DataFrame, findings: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the findings in each ``text`` by ``mask``; those that overlap or touch by one mask.

    All rows and columns stay. A text without findings, or without an id, is unchanged.
    """
    column = get_unused_column_name(docs, "gaps")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        findings.select("doc_id", "start", "end")
        .dropna()
        .withColumn("covered", covered)
    )
    opens_mask = F.col("covered").isNull() | (F.col("start") > F.col("covered"))
    gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    tail = F.struct(
        F.max("end").alias("start"), F.lit(2**31 - 1).cast("long").alias("end")
    )
    gaps = F.array_append(F.sort_array(F.collect_list(F.when(opens_mask, gap))), tail)
    clear = materialize(spans.groupBy("doc_id").agg(gaps.alias(column)))

    text = F.col("text")
    parts = F.transform(
        column, lambda it: F.substr(text, it["start"] + 1, it["end"] - it["start"])
    )
    joined = lookup_join(docs, clear, "doc_id", "left").select(docs["*"], column)
    return joined.withColumn("text", F.coalesce(F.array_join(parts, mask), text)).drop(
        column
    )


def _find_candidates(
    docs: DataFrame, owner: str, repository: str, detectors: Sequence[SecretDetector]
) -> DataFrame:
    """Every long enough match. Its place is the running sum of the gaps and matches before it."""
    hits = F.concat(
        *(_extract_matches(text_or_empty(), detector) for detector in detectors)
    )
    rows = docs.select(
        "doc_id",
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    row_key = ["doc_id", "owner", "repository", "version"]
    found = rows.select(*row_key, F.inline(hits)).distinct()
    end = F.sum("advance").over(Window.partitionBy(*row_key, "kind").orderBy("ordinal"))
    placed = found.withColumns({"start": end - F.col("length"), "end": end})
    return placed.filter("value_hash IS NOT NULL").drop(
        "version", "ordinal", "advance", "length"
    )


def _extract_matches(text: Column, detector: SecretDetector) -> Column:
    """An array with a struct per match. One whose value is too short has no ``value_hash``."""

    def described(found: Column, gaps: Column) -> Column:
        def describe(match: Column, ordinal: Column) -> Column:
            value = F.regexp_extract(match, detector.pattern, detector.group)
            long_enough = F.length(value) >= detector.min_length
            return F.struct(
                F.lit(detector.kind).alias("kind"),
                ordinal.alias("ordinal"),
                (F.length(gaps[ordinal]) + F.length(match)).alias("advance"),
                F.length(match).alias("length"),
                F.when(long_enough, F.sha2(value, 256)).alias("value_hash"),
                (let(value, _entropy) >= detector.live_bits).alias("looks_live"),
            )

        return F.transform(found, describe)

    def with_gaps(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.split(text, detector.pattern))
        return let(gaps, lambda between: described(found, between))

    return let(matches(text, detector.pattern), with_gaps)


def _entropy(value: Column) -> Column:
    """Shannon entropy of a text's characters, in bits per character."""
    shares = F.transform(
        F.array_distinct(matches(value, "(?s).")),
        lambda character: 1 - F.length(F.replace(value, character)) / F.length(value),
    )
    return F.aggregate(
        shares, F.lit(0.0), lambda bits, share: bits - share * F.log2(share)
    )
