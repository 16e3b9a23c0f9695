"""Test that each pipeline stage applies its changes and leaves all other data intact."""

import random

import pytest

import corpus_pipeline
from haulhouse.llm.support import corpus
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

TOXIC, COPY, NEAR_COPY, QUOTING, CONTAMINATED, EXCERPT = range(900, 906)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with a test case for each stage and return its directory and texts.

    The made-up word "grobble" stands in for a toxic term.
    """
    rng = random.Random(1)
    words = {
        doc_id: corpora.generate_words(rng, 150) + ["grobble"] * 3 * (doc_id % 4 == 0)
        for doc_id in range(80)
    }
    benchmark_words = corpora.generate_words(rng, 30)
    words |= {
        TOXIC: corpora.generate_words(rng, 100) + ["grobble"] * 3,
        COPY: words[1],
        NEAR_COPY: words[2][:-1],
        QUOTING: ["own", "words:", *words[3][:60]],
        CONTAMINATED: corpora.generate_words(rng, 50) + benchmark_words,
        EXCERPT: words[5][:40],
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    data_dir = str(tmp_path_factory.mktemp("planted"))
    tables = {
        corpus.DOCUMENTS: [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        corpus.LABELS: [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(80)],
        corpus.BENCHMARK: [(1, " ".join(benchmark_words))],
    }
    for table, rows in tables.items():
        spark.createDataFrame(rows, table.schema).write.parquet(
            table.location(data_dir)
        )
    return data_dir, texts


def test_each_stage_removes_only_expected_documents(spark, planted):
    data_dir, texts = planted
    documents_df, remaining_ids = corpus.DOCUMENTS.read(spark, data_dir), set(texts)
    removed_by_stage = [
        {TOXIC, *range(0, 80, 4)},
        {COPY, NEAR_COPY},
        {EXCERPT},
        {CONTAMINATED},
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        filtered_df, remaining_ids = (
            corpus.materialize_and_free_shuffle(stage(spark, documents_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert filtered_df.dtypes == documents_df.dtypes
        assert collect_sorted_rows(filtered_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
        documents_df = filtered_df
    quoting_df = documents_df.filter(documents_df.doc_id == QUOTING)
    assert collect_sorted_rows(quoting_df, "text", "n_chars") == [("own words: ", 11)]
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")
    } == remaining_ids


@pytest.mark.parametrize(
    "rows", [corpora.generate_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_every_stage_handles_edge_cases(spark, planted, rows):
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    documents_df = corpora.create_documents_df(spark, rows)
    unchanged_rows = {
        row for row in rows if row[0] in (None, 2_000, 2_001, 2_002, 2_003)
    }
    for _, stage in filter_stages:
        result = stage(spark, documents_df, planted[0]).toArrow()
        assert result.column_names == documents_df.columns
        assert unchanged_rows <= set(collect_sorted_rows(result, "doc_id", "text"))
        corpora.assert_keeps_extra_columns(result)
    assert pack(spark, documents_df, planted[0]).filter("start = 0").count() == len(
        rows
    )
