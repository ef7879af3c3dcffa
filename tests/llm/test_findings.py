"""Test that findings of any size join correctly, with minimal shuffling of unmatched documents."""

import pytest
from pyspark.sql import functions as F

from returnrisk.llm import findings
from returnrisk.llm.corpus import nest_documents
from returnrisk.llm.findings import join_findings
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import stage
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, in_order, random_text

JOIN_TYPES = ["left", "inner", "semi", "anti"]


@pytest.fixture(scope="module")
def docs(spark):
    return nest_documents(
        stage(
            make_documents_df(
                spark, [*((n, random_text(n, 5)) for n in range(2000)), *EDGE_CASE_ROWS]
            )
        )
    )


@pytest.fixture(scope="module")
def found(docs):
    sample_df = docs.filter(F.ifnull(F.col("doc.doc_id") % 20 == 8, F.lit(True)))
    return Lookup(
        stage(sample_df.select("row_key", F.hash("doc").alias("note")).distinct()),
        False,
    )


def count_shuffled_rows(plan) -> int:
    """Count the shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_rows = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_rows + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("words", [1000, 4, 1], ids=["roomy", "crowded", "too small"])
def test_matches_plain_join_for_any_prefilter_size(
    monkeypatch, docs, found, how, words
):
    monkeypatch.setattr(findings, "MAX_SIEVE_WORDS", words)
    joined = join_findings(docs, found, how)
    expected = docs.join(found.table, "row_key", how)
    assert joined.dtypes == expected.dtypes
    assert in_order(joined.collect()) == in_order(expected.collect())


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_avoids_shuffling_documents_without_findings(docs, found, how):
    joined = join_findings(docs, found, how)
    num_keys = found.table.count()
    joined.collect()
    assert (
        2 * num_keys
        <= count_shuffled_rows(joined._jdf.queryExecution().executedPlan())
        < 3 * num_keys
    )


def test_empty_tables(docs, found):
    assert join_findings(docs.limit(0), found).collect() == []
    assert (
        join_findings(docs, Lookup(found.table.limit(0), False), "anti").count()
        == docs.count()
    )
