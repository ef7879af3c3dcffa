"""Tests for regex-based and novelty-based secret detection. All credentials are synthetic."""

import random
import re
import string

from returnrisk.llm.secrets import find_common_identifiers, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, in_order

NON_SECRET_TEXTS = [
    "key = get_default_encryption_key_from_environment()",
    "auth: DatabaseConnectionSettingsProvider",
    "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
    "signing key xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "key_file: /etc/application/certificates/server",
    "The key responsibilities of the internationalization team",
    "def fetch_warehouse_inventory_rows(): ...\ncache_key = fetch_warehouse_inventory_count",
]


def random_key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(f"(?ai){assignment_pattern}", text)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(spark, texts, **options):
    results = sorted(
        scan_secrets(make_documents_df(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            texts[doc_id][span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "novel"
        ]
        for doc_id, spans in results
    ]


def test_base_spans_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = """Token|API_key|ſecret|toKen|passwd|=|:| |"|'|abc|AKIA|ZZ09ZZ09|0123456789ab|🙂|\n"""
    texts = ["".join(rng.choices(fragments.split("|"), k=40)) for _ in range(500)]
    rows = [
        *enumerate([*texts, "key " + "f" * 300_000, "token " * 50_000]),
        *EDGE_CASE_ROWS,
    ]
    actual = [
        (doc_id, [span[:3] for span in spans if span["kind"] != "novel"])
        for doc_id, spans in scan_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert in_order(actual) == in_order(
        (doc_id, base_spans(text or "")) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_flags_random_keys_but_not_identifiers_after_sensitive_keywords(spark):
    keys = [random_key(n, 20 + n) for n in range(30)]
    keys += [random_key(n, 40, "0123456789ABCDEF") for n in range(10)]
    texts = [
        f"curl -H 'Authorization: Bearer {key}' # or pass {key} as a flag"
        for key in keys
    ]
    non_novel_texts = [
        *NON_SECRET_TEXTS,
        f"the build id is {random_key(0)}",
        f"token={random_key(1)}",
    ]
    actual = find_novel_secrets(spark, [*texts, *non_novel_texts])
    assert [set(matches) for matches in actual] == [{key} for key in keys] + [
        set()
    ] * len(non_novel_texts)


def test_common_identifiers_include_shared_names_but_not_shared_keys(spark):
    key = random_key(5, alphabet=string.ascii_letters)
    name = "ZqxjvKwyzzBxqjfVzkwq"
    texts = [f"Zqxjv Kwyzz Bxqjf Vzkwq, auth {key} {n}" for n in range(4)]
    identifiers = find_common_identifiers(make_documents_df(spark, enumerate(texts)))
    assert identifiers == ["Bxqjf", "Kwyzz", "Vzkwq", "Zqxjv", "auth"]
    assert find_novel_secrets(spark, [f"key: {name}"], identifiers=[]) == [[name]]
    assert find_novel_secrets(spark, [f"key: {name}", *texts]) == [[], *[[key]] * 4]
