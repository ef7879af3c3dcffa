"""Tests that each corpus pipeline stage removes only the documents it targets."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from returnrisk.operators.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    in_order,
    random_text,
    replace_words,
)
from tests.llm.test_byte_pairs import load_tiktoken_encoder, ranks_path
from tests.llm.test_toxicity import example, labels

ITEM = random_text(5000, 40)
ORIGINAL = random_text(5001, 200)


def write_pipeline_inputs(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    docs_df = make_documents_df(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": docs_df,
        "labels": labels(spark, label_rows),
        "benchmark": make_documents_df(spark, benchmark_rows, "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return docs_df


@pytest.mark.usefixtures("many_partitions")
def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    injected_rows = [
        (500, ORIGINAL),
        (501, ORIGINAL),
        (502, replace_words(ORIGINAL, 100)),
        (503, f"{random_text(5003, 50)} {ITEM}"),
        (504, f"{ORIGINAL}.\n{random_text(5004, 50)}"),
    ]
    rows = [*map(example, range(200)), *injected_rows, *EDGE_CASE_ROWS]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    docs_df = write_pipeline_inputs(spark, tmp_path, rows, label_rows, [(1, ITEM)])

    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [range(0, 200, 4), [501], [502, 901, 908, None], [503]]
    for (_, apply_filter), expected_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        filtered_df = stage(apply_filter(spark, docs_df, str(tmp_path)))
        dropped_rows = (
            docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id")).collect()
        )
        assert in_order(dropped_rows) == in_order(zip(expected_ids, strict=True))
        assert_columns_pass_through(filtered_df, docs_df)
        docs_df = filtered_df

    trimmed_rows = docs_df.filter("doc_id = 504").select("text", "n_chars").collect()
    assert trimmed_rows == [(random_text(5004, 50), len(random_text(5004, 50)))]
    encode = load_tiktoken_encoder(ranks_path())
    expected = [(row["doc_id"], encode(row["text"] or "")) for row in docs_df.collect()]
    tokens_df = tokenize(spark, docs_df, str(tmp_path)).select("doc_id", "token_ids")
    assert in_order(tokens_df.collect()) == in_order(expected)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_pipeline_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run_corpus_pipeline(spark, str(tmp_path)).collect() == []
