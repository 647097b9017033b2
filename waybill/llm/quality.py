"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.columns import WORD_PATTERN, indices, let, matches, text_or_empty

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this from or are have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par plus pas au sur ne se
    de la que el en y a los del se las por un para con no una su al es lo como
    """.split())

# Maps each ratio to the counts used as its numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A range check on a count or ratio. Both bounds are inclusive and optional."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        """Return whether a text with these counts fails the rule."""
        value = (
            _ratio(counts, self.measure)
            if self.measure in RATIOS
            else counts[self.measure]
        )
        below_min = F.lit(False) if self.least is None else value < self.least
        above_max = F.lit(False) if self.most is None else value > self.most
        return below_min | above_max


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "repeat_word_ratio", most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", least=2.5, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("shouting", "capital_ratio", most=0.4),
    Rule("mostly_digits", "digit_ratio", most=0.4),
    Rule("no_stop_words", "stop_word_ratio", least=0.04),
    Rule("stutter", "doubled_word_ratio", most=0.3),
    Rule("repeated_lines", "dup_line_ratio", most=0.3),
    Rule("bullet_list", "bullet_line_ratio", most=0.9),
    Rule("teasers", "ellipsis_line_ratio", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts and ratios, ``failed_rules`` and ``kept`` flag.

    Needs no shuffle or Python UDF. A null text is treated as empty, and a ratio with a zero
    denominator is 0. Rows are evaluated independently, so duplicates and null ids pass through.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = (F.when(rule.broken(counts), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        metrics = counts
        for name in RATIOS:
            metrics = metrics.withField(name, _ratio(counts, name))
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    counts_array = F.array(_counts(text_or_empty(), stop_words))
    return docs.select("doc_id", F.inline(F.transform(counts_array, evaluate_rules)))


def _ratio(counts: Column, name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return F.coalesce(F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0))


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all counts. Lines are split on LF, and those with no words are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(matches(text, r"[#*$%&|<>]")),
            "n_capitals": F.size(matches(text, r"\p{Lu}")),
            "n_digits": F.size(matches(text, r"[0-9]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        matches(text, WORD_PATTERN),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, including each n-gram's first occurrence.

    Most texts take a fast path, where distinct hashes rule out duplicates. Otherwise the n-grams
    themselves are sorted, giving an exact count in O(n log n) time.
    """
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def hash_ngrams(word_hashes: Column) -> Column:
        return F.transform(
            indices(num_ngrams),
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, REPEAT_WINDOW)),
        )

    ngram_hashes = let(F.transform(words, lambda word: F.crc32(word)), hash_ngrams)
    duplicate_starts = let(
        F.sort_array(F.transform(indices(num_ngrams), build_ngram)),
        find_duplicate_starts,
    )
    return F.when(
        F.size(F.array_distinct(ngram_hashes)) < num_ngrams,
        let(duplicate_starts, count_covered_words),
    ).otherwise(0)
