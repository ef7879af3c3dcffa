"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from returnrisk.llm.line_duplicates import (
    drop_duplicate_lines,
    find_duplicate_lines,
    is_within_edit_distance,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    in_order,
    random_text,
)


@cache
def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_deduplicate_lines(rows, max_edits):
    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if line.strip():
                if any(edit_distance(line, other) <= max_edits for other in seen_lines):
                    removed.append(index)
                seen_lines.add(line)
        output_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        yield doc_id, len(lines), len(removed), removed, "\n".join(output_lines)


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_bounded_check_matches_full_edit_distance(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        edit_distance(first, second) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_short_random_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("ab é🙂", k=rng.randrange(11))) for _ in range(480)]
    rows = [
        (doc_id, "\n".join(lines[doc_id::60])) for doc_id in rng.sample(range(60), 60)
    ]
    actual = find_duplicate_lines(make_documents_df(spark, rows), max_edits).collect()
    assert in_order(actual) == in_order(brute_force_deduplicate_lines(rows, max_edits))


@pytest.mark.usefixtures("every_key_hot")
def test_handles_long_lines_skew_and_edge_cases(spark):
    line = random_text(1, 30)
    long_line = random_text(2, 3000)
    edited = [f"X{line}", line[1:], f"{line[:90]}X{line[91:]}", f"{line}X"]
    two_edit_line = f"{line[:20]}X{line[20:150]}X{line[150:]}"
    deduplicated = {
        (
            2,
            "\n".join(["two of them", *edited, "", two_edit_line]),
        ): f"two of them\n\n{two_edit_line}",
        (3, f"{long_line[:9000]}{long_line[9001:]}\nthird"): "third",
        (None, f"{line}\nwithout an id"): "without an id",
        **{
            (n, f"menu\n{random_text(n, 9)}\nmenu"): random_text(n, 9)
            for n in range(10, 200)
        },
    }
    unchanged = [(1, f"menu\n{line}\n{long_line}"), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, [*deduplicated, *unchanged, (4, f" \n{line}\n")])
    result_df = drop_duplicate_lines(docs)
    expected = [
        *unchanged,
        *((doc_id, text) for (doc_id, _), text in deduplicated.items()),
    ]
    assert in_order(result_df.select("doc_id", "text").collect()) == in_order(expected)
    assert_columns_pass_through(result_df, docs)


def test_handles_empty_input_and_validates_max_edits(spark):
    assert find_duplicate_lines(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        find_duplicate_lines(make_documents_df(spark, []), max_edits=4)
