"""Tests for the corpus pipeline and for running each query on empty tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import queries
from ledgerline.llm.byte_bpe import Vocabulary, decode
from ledgerline.llm.staging import arrow_schema
from ledgerline.sources.inputs import read_input
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import to_dicts


def write_input_tables(directory, **rows_by_table):
    for table in (
        queries.DOCUMENTS,
        queries.BENCHMARK,
        queries.CONVERSATIONS,
        queries.EMBEDDINGS,
    ):
        rows = [
            dict(zip(table.columns, row)) for row in rows_by_table.get(table.name, [])
        ]
        path = directory / f"{table.name}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table.schema)), path)
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    clean_text, leaky_text, question = (
        generate_text(rng, count) for count in (80, 80, 20)
    )
    # The password is a fake test value.
    texts = [
        clean_text,
        f"{clean_text} more",
        f"{leaky_text} password=hunter2hunter2",
        None,
        "",
        "12 34",
    ]
    texts.append(f"{generate_text(rng, 50)} {question}")
    docs = [(i, text, "xx", None, None) for i, text in enumerate(texts)]
    data_dir = write_input_tables(
        tmp_path, documents=docs + docs[:1], benchmark=[(1, question)]
    )

    result_df = decode(corpus_pipeline.run(spark, data_dir), Vocabulary.load()).orderBy(
        "doc_id"
    )
    redacted_text = f"{leaky_text} password=[SECRET]"
    assert [
        (row["doc_id"], row["decoded"].decode(), row["n_chars"])
        for row in to_dicts(result_df)
    ] == [
        (0, clean_text, len(clean_text)),
        (2, redacted_text, len(redacted_text)),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rng = random.Random(13)
    short_text, long_text, question = (
        generate_text(rng, count) for count in (30, 40_000, 20)
    )
    rows = [
        (1, short_text),
        (1, short_text),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, question),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"lang": F.lit("xx"), "n_chars": F.lit(0)}
    )
    actual = to_dicts(
        stage(spark, docs_df, write_input_tables(tmp_path, benchmark=[(1, question)]))
    )
    assert_columns_preserved(actual)
    expected_ids = {
        "language_id": [1, 1, 4],
        "near_dedup": [1, 2, 3, 4],
        "decontamination": [1, 1, 2, 3],
    }
    actual_ids = sorted((row["doc_id"] for row in actual), key=str)
    assert actual_ids == [*expected_ids.get(name, [1, 1, 2, 3, 4]), None]


def run_chat_round_trip(spark, data_dir):
    return queries.chat_round_trip(read_input(spark, data_dir, queries.CONVERSATIONS))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_string_removal,
        queries.repeated_sentence_removal,
        queries.embedding_neighbours,
        queries.token_round_trip,
        queries.document_shards,
        queries.secret_findings,
        queries.language_predictions,
        queries.manifest_verification,
        queries.embedding_codes,
        run_chat_round_trip,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path)).collect() == []
