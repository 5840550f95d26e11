"""Tests that all document operators and stages handle edge-case rows per ``ranlens.llm.corpus``."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ranlens.llm import queries
from ranlens.llm.corpus import get_document_texts
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_words,
    create_dirty_documents_df,
)
from tests.support import assert_same_rows, create_df

QUERIES = (
    queries.stored_tokens,
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.near_duplicate_classes,
)
STAGES = [stage for _, stage in corpus_pipeline.STAGES]

PASSAGES = [" ".join(generate_words(random.Random(seed), 40)) for seed in range(6)]
# The email address is synthetic.
TEXTS = assign_doc_ids(
    [*EDGE_CASE_TEXTS, *PASSAGES, PASSAGES[0], None, "", "write to ann@example.org"]
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    clean_df = create_documents_df(spark, TEXTS)
    labels = [(doc_id, 0) for doc_id in TEXTS] + [(None, 1), (min(TEXTS), None)]
    benchmark_items = [
        (1, PASSAGES[1]),
        (1, PASSAGES[1]),
        (2, None),
        (3, ""),
        (None, PASSAGES[2]),
    ]
    shared_tables = {
        "labels": create_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id bigint, text string"),
    }
    data_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("tidy", "untidy", "empty")
    }
    for name, data_dir in data_dirs.items():
        tables = {
            **shared_tables,
            "documents": (
                create_dirty_documents_df(spark, TEXTS)
                if name == "untidy"
                else clean_df
            ),
        }
        for table, df in tables.items():
            df.filter(lit(name != "empty")).write.parquet(f"{data_dir}/{table}.parquet")

    def run_step(step, data_dir):
        input_dfs = (
            [queries.read_table(spark, data_dir, "documents")] if step in STAGES else []
        )
        return step(spark, *input_dfs, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            step: {
                name: pool.submit(run_step, step, str(data_dir))
                for name, data_dir in data_dirs.items()
            }
            for step in (*QUERIES, *STAGES)
        }


@pytest.mark.parametrize("step", [*QUERIES, *STAGES])
def test_null_ids_duplicates_and_column_name_collisions_do_not_affect_results(
    results, step
):
    clean_result, dirty_result = (
        results[step][name].result() for name in ("tidy", "untidy")
    )

    assert_same_rows(dirty_result.select(clean_result.column_names), clean_result)


@pytest.mark.parametrize("step", [*QUERIES, *STAGES])
def test_empty_input_returns_no_rows_with_same_schema(results, step):
    clean_result, empty_result = (
        results[step][name].result() for name in ("tidy", "empty")
    )

    assert empty_result.num_rows == 0
    assert (empty_result.column_names, empty_result.schema.types) == (
        clean_result.column_names,
        clean_result.schema.types,
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_rows_for_null_empty_and_very_long_texts(results, query):
    assert set(results[query]["tidy"].result()["doc_id"].to_pylist()) == set(TEXTS)


@pytest.mark.parametrize("stage", STAGES[:-1])
def test_stage_preserves_edge_case_texts_and_extra_columns(results, stage):
    output = results[stage]["untidy"].result()

    assert output.column_names == ["doc_id", "text", *CLASHING_COLUMNS]
    assert {
        value for name in CLASHING_COLUMNS for value in output[name].to_pylist()
    } == {"mine"}
    assert set(output["text"].to_pylist()) >= set(EDGE_CASE_TEXTS)


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).selectExpr(
        "int(id) AS doc_id", "string(X'61FF62') AS text"
    )

    assert_same_rows(get_document_texts(invalid_utf8_df), [(0, "a�b")])
