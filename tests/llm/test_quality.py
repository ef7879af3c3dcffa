"""Tests that quality metrics match a Python reference and filtering is independent of rule order."""

import re
from collections import Counter
from time import thread_time

import pyarrow.compute as pc

from returnrisk.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    evaluate_quality,
    plan_cascade,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, in_order, random_text

WORDS = random_text(1, 80).split()
LOW_QUALITY_TEXTS = {
    "symbols": " | ".join(WORDS),
    "word_length": " ".join(word * 3 for word in WORDS),
    "duplicate_lines": "\n".join(
        [*WORDS[:20], *WORDS[:20][::-1], *WORDS[:20:2], *WORDS[1:20:2]]
    ),
    "capitals": " ".join(WORDS).upper(),
    "exclamations": "!! ".join(WORDS),
    "numbers": " ".join(str(1000 + n) for n in range(80)),
    "cut_off_lines": "...\n".join(WORDS),
    "bullet_lines": "".join(f"\n- {word}" for word in WORDS),
    "broken_encoding": "� ".join(WORDS),
    "filler_text": " ".join(["Lorem Ipsum", *WORDS]),
}


def expected_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    texts = [
        "a b c a b c\nx\n\nx\n x\nx\r\n \n ",
        "a a a a",
        "a\x0bb\x0cc\x1cd e #*$%&|<>",
        " ".join(WORDS[:49]),
        " ".join(WORDS[:50]),
        " ".join(WORDS[:45] + WORDS[:15]),
        " ".join(WORDS[:44] + WORDS[:15]),
        *LOW_QUALITY_TEXTS.values(),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    actual = quality_df.drop("n_lines", "kept", "rejected_by").collect()
    assert in_order(actual) == in_order(
        (doc_id, *expected_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_rejects_only_low_quality_text_regardless_of_rule_order(spark):
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), *(random_text(n, 300) for n in range(5))]
        ),
    )
    for rules, sample_rows in ((DEFAULT_RULES, 1000), (DEFAULT_RULES[::-1], 0)):
        results = (
            evaluate_quality(docs_df, rules, sample_rows).orderBy("doc_id").collect()
        )
        assert [row["rejected_by"] for row in results] == [
            *LOW_QUALITY_TEXTS,
            *[None] * 5,
        ]
        assert [row["kept"] for row in results] == [False] * len(LOW_QUALITY_TEXTS) + [
            True
        ] * 5


def test_cascade_orders_rules_by_marginal_rejections_per_cost_and_short_circuits(spark):
    def make_rule(name, pattern, seconds_per_row):
        def rejects(texts, _):
            deadline = thread_time() + seconds_per_row * len(texts)
            while thread_time() < deadline:
                pass
            return pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )

        return QualityRule(name, rejects)

    rules = [
        make_rule("slow", "^[0-6]", 0.03),
        make_rule("redundant", "^[0-3]", 0.002),
        make_rule("narrow", "^9", 0.002),
        make_rule("wide", "^[0-5]", 0.002),
    ]
    docs_df = make_documents_df(
        spark, ((n, f"{n % 10} {random_text(n, 60)}") for n in range(60))
    )
    plan = plan_cascade(docs_df, rules)
    assert [profile.rule.name for profile in plan] == [
        "wide",
        "narrow",
        "slow",
        "redundant",
    ]
    assert [profile.rejected_share for profile in plan] == [0.6, 0.25, 1 / 3, 0]
    rejection_counts = Counter(
        row["rejected_by"] for row in evaluate_quality(docs_df, rules).collect()
    )
    assert rejection_counts == {"wide": 36, "narrow": 6, "slow": 6, None: 12}
