"""Test the corpus pipeline end to end, and each stage and document operator on edge-case tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from doorstep.llm import queries
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
)
from tests.tables import make_df

BENCHMARK_ITEM = " ".join(make_unique_words(0, 20))
PER_DOCUMENT_QUERIES = [
    queries.secret_spans,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.toxicity_scores,
    queries.repetition_quality,
    queries.simhash_groups,
    queries.personal_data_spans,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row bits count rank words seed spans ids kept score toxic a.b".split()
)


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory) -> str:
    """Write tables that are empty or have nulls in all columns, duplicate rows and IDs, bad UTF-8 and name conflicts."""
    rows = [
        (doc_id, text)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, BENCHMARK_ITEM, " ".join(make_unique_words(1, 30))]
        )
    ]
    invalid_id_rows = [
        (None, " ".join(make_unique_words(2, 30))),
        (None, None),
        (3, " ".join(make_unique_words(3, 30))),
    ]
    docs_df = make_df(spark, [*rows, *rows[-3:], *invalid_id_rows], DOCUMENT_SCHEMA)
    invalid_utf8_df = docs_df.limit(1).withColumn(
        "text",
        F.expr(f"concat(string(X'FF20C3'), ' {' '.join(make_unique_words(4, 30))}')"),
    )
    tables_dir = str(tmp_path_factory.mktemp(request.param))
    inputs = {
        "documents": docs_df.union(invalid_utf8_df).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("k"), F.lit(1)))
        ),
        "benchmark": make_documents(spark, [BENCHMARK_ITEM, BENCHMARK_ITEM, None]),
        "labels": make_df(
            spark,
            [(1, 1), (3, 0), (3, 0), (4, 1), (5, None), (None, 1)],
            "doc_id bigint, toxic int",
        ),
    }
    for name, df in inputs.items():
        (df if request.param == "odd" else df.limit(0)).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return tables_dir


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_input_row(spark, tables, query):
    expected = collect_sorted_tuples(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id")
    )
    assert [row[:1] for row in collect_sorted_tuples(query(spark, tables))] == expected


@pytest.mark.parametrize(
    "stage, n_kept",
    list(zip(dict(corpus_pipeline.STAGES).values(), [7, 12, 16, 18, 18])),
)
def test_stage_handles_edge_case_and_empty_tables(spark, tables, stage, n_kept):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    result_df = stage(spark, docs_df, tables)
    assert len(result_df.collect()) == (0 if docs_df.isEmpty() else n_kept)
    assert stage is corpus_pipeline.bpe_encoding or result_df.dtypes == docs_df.dtypes


def test_pipeline_keeps_only_clean_documents_and_masks_pii(spark, tmp_path):
    # The email address is synthetic.
    clean_text = " ".join(make_unique_words(1, 3_000))
    pii_doc_body = " ".join(make_unique_words(2, 30))
    rejected_texts = [
        "spam " * 50,
        "too short",
        clean_text.upper() + " more",
        f"{pii_doc_body} {BENCHMARK_ITEM}",
    ]
    texts = [clean_text, *rejected_texts, f"ann@example.com {pii_doc_body}"]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    make_documents(spark, [BENCHMARK_ITEM]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (0, clean_text),
        (5, f"[EMAIL] {pii_doc_body}"),
    ]
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in rows)

    masked_df = corpus_pipeline.personal_data(
        spark, make_documents(spark, texts), str(tmp_path)
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_sorted_by_id(masked_df)
    )
