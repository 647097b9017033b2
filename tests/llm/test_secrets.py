"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
import string

from tests.llm.support import assert_no_python_or_cross_joins, table
from tests.support import assert_same_rows, collect_rows
from waybill.llm.queries import secret_findings
from waybill.llm.secrets import find_secrets, redact

DOCS_SCHEMA = "doc_id long, source string, text string"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def made_up_hex(seed: str) -> str:
    return hashlib.sha1(seed.encode()).hexdigest()


def compute_expected_findings(doc_id: int, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = (sum(row[2] == kind for row in findings) for kind in PATTERNS)
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest()


def test_base_findings_match_python_regex_scan(spark, chance, tmp_path, stored):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "📦",
        "AKIA",
        "Z9" * 4,
        "0af" * 4,
    ]
    texts = [None, "", "token=token: abcdefgh", f"é {made_up_hex('often')} " * 5000]
    texts += ["".join(chance.choices(fragments, k=60)) for _ in range(300)]
    rows = [(doc_id, "owner", text) for doc_id, text in enumerate(texts)]
    table(spark, rows, DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    findings_df = secret_findings(spark, str(tmp_path))

    assert_same_rows(
        findings_df.select(findings_df.columns[:5]),
        [compute_expected_findings(*row) for row in enumerate(texts)],
    )
    assert_no_python_or_cross_joins([findings_df, *stored])


def test_owner_count_distinguishes_examples_from_credentials(spark, chance):
    def generate_token() -> str:
        return "".join(chance.sample(string.ascii_letters + string.digits, 40))

    example_key, shared_key, live_key, example_token = (
        *map(made_up_hex, ("manual", "forked", "own")),
        generate_token(),
    )
    rows = [
        (n, f"owner {n % 5}" if n % 5 else None, f"{example_key} {example_token}")
        for n in range(10)
    ]
    rows += [(20 + n, "one owner", live_key) for n in range(12)]
    rows += [
        (40, "a", shared_key),
        (41, "b", shared_key),
        (41, "b", shared_key),
        (42, "a", generate_token()),
    ]
    rows += [
        (43, "a", "password = xxxxxxxx"),
        (None, "a", "db://app:k3Zp9qLw@example.invalid"),
    ]

    findings_df = find_secrets(table(spark, rows, DOCS_SCHEMA))

    assert_same_rows(
        findings_df.groupBy("kind", "n_owners", "n_repositories", "verdict").count(),
        [
            ("hex", 5, 10, "example", 10),
            ("hex", 1, 12, "live", 12),
            ("hex", 2, 2, "shared", 2),
            ("opaque", 1, 1, "live", 1),
            ("assign", 1, 1, "weak", 1),
            ("url_password", 1, 1, "live", 1),
        ],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret = made_up_hex("leak")
    texts = [f'📦 token = "{secret}" and {secret}', f"{secret}!", "clean", None]
    docs = table(spark, [(n, "a", text) for n, text in enumerate(texts)], DOCS_SCHEMA)

    redacted_df = redact(docs, find_secrets(docs), mask="*")

    assert redacted_df.columns == docs.columns
    expected = ['📦 *" and *', "*!", "clean", None]
    assert collect_rows(redacted_df.orderBy("doc_id").select("text", "gaps")) == [
        (text, "extra") for text in expected
    ]
    assert redact(docs.limit(0), find_secrets(docs.limit(0))).count() == 0
