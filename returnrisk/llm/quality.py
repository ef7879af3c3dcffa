"""Document quality filtering with a short-circuiting cascade of rules.

Each rule is profiled on a sample to measure its cost and which documents it rejects. The rules then
run in order of rejections per second, each on the documents that passed all earlier rules. The
sample affects only the order: a document is kept if no rule rejects it, regardless of that order.
"""

import string
from collections.abc import Callable, Mapping, Sequence
from time import thread_time
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.batches import hash_slices, apply_in_chunks, mix64
from returnrisk.llm.corpus import sanitized_text
from returnrisk.llm.words import Words, build_byte_mask, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SAMPLE_ROWS = 2000
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_IS_SYMBOL = build_byte_mask("#*$%&|<>")
_IS_UPPER = build_byte_mask(string.ascii_uppercase)
_IS_LOWER = build_byte_mask(string.ascii_lowercase)

Statistics = Mapping[str, np.ndarray]


class QualityRule(NamedTuple):
    """A named predicate that takes texts and their statistics and returns a rejection mask."""

    name: str
    rejects: Callable[[pa.Array, Statistics], np.ndarray]


class RuleProfile(NamedTuple):
    """A rule's measured cost and its rejection rate on documents that passed earlier rules."""

    rule: QualityRule
    seconds_per_document: float
    rejected_share: float


def pattern_rule(
    name: str, pattern: str, max_ratio: float, denominator: str
) -> QualityRule:
    """Build a rule that rejects texts with over ``max_ratio`` RE2 matches per ``denominator``."""

    def rejects(texts: pa.Array, statistics: Statistics) -> np.ndarray:
        match_counts = pc.count_substring_regex(texts, pattern).to_numpy()
        return match_counts > max_ratio * statistics[denominator]

    return QualityRule(name, rejects)


def ratio_rule(
    name: str, numerator: str, denominator: str, min_ratio: float, max_ratio: float
) -> QualityRule:
    """Build a rule that rejects texts where the ratio of two statistics is out of range."""

    def rejects(_: pa.Array, statistics: Statistics) -> np.ndarray:
        ratio = statistics[numerator] / np.maximum(statistics[denominator], 1)
        return (ratio < min_ratio) | (ratio > max_ratio)

    return QualityRule(name, rejects)


def _is_mostly_uppercase(texts: pa.Array, _: Statistics) -> np.ndarray:
    words = Words.as_typed(texts)
    upper, lower = (
        words.count_bytes(mask.take(words.data)) for mask in (_IS_UPPER, _IS_LOWER)
    )
    return upper > lower


# Most thresholds follow Rae et al. (2021) and Raffel et al. (2020).
DEFAULT_RULES = (
    ratio_rule("symbols", "n_symbols", "n_words", 0, 0.1),
    ratio_rule("word_length", "word_chars", "n_words", 3, 10),
    ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 0, 0.5),
    QualityRule("capitals", _is_mostly_uppercase),
    pattern_rule("exclamations", r"[!?]{2,}", 0.1, "n_words"),
    pattern_rule("numbers", r"\s[0-9][0-9.,:/-]*", 0.4, "n_words"),
    pattern_rule("cut_off_lines", r"(\.\.\.|…)[ \r]*(\n|$)", 0.3, "n_lines"),
    pattern_rule("bullet_lines", r"\n[ \t]*[-•‣◦] ", 0.9, "n_lines"),
    pattern_rule("broken_encoding", "�", 0.02, "n_words"),
    pattern_rule("filler_text", r"(?i)lorem ipsum", 0, "n_words"),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return full-text statistics and a quality verdict for every row, including duplicates.

    Words are split on ASCII whitespace, and blank lines are not counted. ``n_repeat_words`` counts
    the words in trigrams that occur more than once. ``base_failed`` flags texts under 50 words
    (including empty and null ones) and texts where over half the words are repeats. Any other text
    is ``kept`` unless a rule rejects it; ``rejected_by`` is the first such rule in this run's order.
    """
    cascade = [profile.rule for profile in plan_cascade(docs, rules, sample_rows)]

    def evaluate_batch(texts: pa.Array) -> dict:
        statistics = _compute_statistics(texts)
        base_failed = _fails_base_rules(statistics)
        keep_mask = ~base_failed
        rejected_by = np.full(len(texts), None)
        for rule in cascade:
            remaining_rows = np.flatnonzero(keep_mask)
            if not len(remaining_rows):
                break
            rejected = remaining_rows[
                rule.rejects(*_take_rows(texts, statistics, remaining_rows))
            ]
            keep_mask[rejected], rejected_by[rejected] = False, rule.name
        return {
            **statistics,
            "base_failed": base_failed,
            "kept": keep_mask,
            "rejected_by": rejected_by,
        }

    count_fields = ", ".join(f"{name} long" for name in STATISTICS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, rejected_by string"
    evaluated = docs.select(
        "doc_id",
        apply_in_chunks(evaluate_batch, sanitized_text(), schema).alias("verdict"),
    )
    return evaluated.select("doc_id", "verdict.*")


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Order the rules by rejections per unit cost, measured on about ``sample_rows`` documents.

    Documents rejected by an earlier rule do not count toward later ones. Ties go to the cheaper rule.
    """
    if not rules:
        return []
    outcomes = _profile_rules_on_sample(docs, rules, sample_rows).collect()
    doc_counts = np.array([row["documents"] for row in outcomes])
    rejected = np.array([row["rejected"] for row in outcomes], bool).reshape(
        -1, len(rules)
    )
    seconds = np.array([row["seconds"] for row in outcomes]).reshape(-1, len(rules))
    costs = np.maximum(seconds.sum(axis=0) / max(doc_counts.sum(), 1), 1e-9)

    plan, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = doc_counts @ rejected / max(doc_counts.sum(), 1)
        best = max(remaining, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        plan.append(
            RuleProfile(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        doc_counts = doc_counts * ~rejected[:, best]
    return plan


def _profile_rules_on_sample(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> DataFrame:
    """Return the document count and rule timings for each combination of verdicts in a sample."""

    def profile_batch(texts: pa.Array) -> dict:
        statistics = _compute_statistics(texts)
        passed_base = ~_fails_base_rules(statistics)
        rejected = np.zeros((len(texts), len(rules)), bool)
        seconds = np.zeros(rejected.shape)
        subset = _take_rows(texts, statistics, np.flatnonzero(passed_base))
        for index, rule in enumerate(rules if passed_base.any() else ()):
            start_time = thread_time()
            rejected[passed_base, index] = rule.rejects(*subset)
            seconds[passed_base, index] = (
                thread_time() - start_time
            ) / passed_base.sum()
        return {
            "reached": passed_base,
            "rejected": rejected.tolist(),
            "seconds": seconds.tolist(),
        }

    sample = docs.sample(fraction=min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    schema = "reached boolean, rejected array<boolean>, seconds array<double>"
    profiled = sample.select(
        apply_in_chunks(profile_batch, sanitized_text(), schema).alias("trial")
    )
    seconds = F.array(*(F.sum(F.col("seconds")[index]) for index in range(len(rules))))
    return (
        profiled.select("trial.*")
        .filter("reached")
        .groupBy("rejected")
        .agg(F.count("*").alias("documents"), seconds.alias("seconds"))
    )


def _take_rows(texts: pa.Array, statistics: Statistics, indices: np.ndarray) -> tuple:
    return texts.take(indices), {
        name: values[indices] for name, values in statistics.items()
    }


def _fails_base_rules(statistics: Statistics) -> np.ndarray:
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_statistics(texts: pa.Array) -> Statistics:
    words = Words.as_typed(texts)
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    n_lines, n_distinct_lines = _line_counts(words)
    return {
        "n_words": words.counts(),
        "word_chars": words.total(words.lengths) - continuation_bytes,
        "n_symbols": words.count_bytes(_IS_SYMBOL.take(words.data)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": n_lines,
    }


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = words.starts.searchsorted(ends) > words.starts.searchsorted(starts)
    starts, ends = starts[has_word], ends[has_word]
    row_ids = words.byte_bounds.searchsorted(starts, "right") - 1
    line_keys = hash_slices(words.data, starts, ends - starts) + mix64(row_ids)
    _, first_indices = np.unique(line_keys, return_index=True)
    n_texts = len(words.counts())
    return np.bincount(row_ids, minlength=n_texts), np.bincount(
        row_ids[first_indices], minlength=n_texts
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    row_ids = words.owners()
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        row_ids[: len(ngram_hashes)] == row_ids[REPEAT_WINDOW - 1 :]
    )
    ngram_keys = ngram_hashes[starts] + mix64(row_ids[starts])
    order = np.argsort(ngram_keys)
    duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeated = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(row_ids), bool)
    covered[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
