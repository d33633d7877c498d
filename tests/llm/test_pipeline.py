"""Integration tests for the pipeline, and for all queries with empty input or lost shuffle output."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from coverbook.llm import queries
from coverbook.llm.documents import read_documents
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

NATIVE_QUERIES = [queries.shard_documents, queries.mix_sources, queries.quality_rules]
QUERIES = [
    *NATIVE_QUERIES,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.toxicity_scores,
    queries.substring_dedup,
    queries.token_id_files,
    queries.exact_dedup,
    queries.best_fit_packing,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_documents")
    make_documents_df(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(side_by_side, spark, empty_dir, query):
    def check(query):
        result_df = query(spark, empty_dir)
        assert "doc_id" in result_df.columns and result_df.collect() == []

    side_by_side(check)


def test_lost_shuffle_output_does_not_change_results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("documents")
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n % 40, 90)} {generate_text(n % 4, 9)}") for n in range(60)
    ]
    docs = make_documents_df(spark, rows)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))

    def run_query(query) -> Counter:
        result_df = query(spark, str(data_dir))
        exprs = [
            f"round({name}, 9)" if dtype == "double" else name
            for name, dtype in result_df.dtypes
        ]
        return to_row_multiset(result_df.selectExpr(*exprs))

    # Unregister shuffle output as Spark does on executor loss. Local mode has only one executor.
    spark_env = spark._jsc.sc().env()
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        baseline = list(pool.map(run_query, QUERIES))
        futures = [pool.submit(run_query, query) for query in QUERIES]
        for _ in range(12):
            if wait(futures, timeout=1).not_done:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    assert [future.result() for future in futures] == baseline


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plan_has_no_python_udfs(spark, empty_dir, query):
    plan = query(spark, empty_dir)._jdf.queryExecution().analyzed().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases(side_by_side, spark, stage):
    def check(stage):
        docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
        result_df = stage(spark, docs, "unused")
        if stage is corpus_pipeline.pack_sequences:
            assert to_row_multiset(
                result_df.where("piece = 0"), "doc_id"
            ) == to_row_multiset(docs, "doc_id")
        else:
            assert result_df.dtypes == docs.dtypes
            assert Counter() < to_row_multiset(result_df) < to_row_multiset(docs)

    side_by_side(check)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 150), "en", "books" if n % 9 == 0 else "web")
        for n in range(200)
    ]
    long_text = generate_text(300, 3000)
    injected_rows = [
        (300, long_text),
        (301, long_text + " One more."),
        (302, clean_rows[0][1].replace("k", "K", 1)),
        (303, "Too short."),
        # Synthetic text, deliberately corrupted for this test.
        (304, generate_text(304, 150).replace(" ", "$$$ ")),
    ]
    make_documents_df(spark, clean_rows + injected_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    tables = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    tables = [read_documents(spark, str(tmp_path)), *tables]
    raw, filtered, exact_deduped, near_deduped, mixed, _ = [
        {row.doc_id for row in t.collect()} for t in tables
    ]
    assert (raw - filtered, filtered - exact_deduped, exact_deduped - near_deduped) == (
        {303, 304},
        {0},
        {301},
    )
    books = {row[0] for row in clean_rows if row[3] == "books"}
    assert (
        len(mixed & books) / len(books)
        > 1.5 * len(mixed - books) / len(near_deduped - books)
        > 0
    )
    assert {row.doc_id for row in packed_df.collect()} == mixed
