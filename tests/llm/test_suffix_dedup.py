"""Test byte-level substring deduplication against a brute-force search."""

import hashlib

import pytest

from haulhouse.llm import suffix_dedup
from haulhouse.llm.support.corpus import DOCUMENTS
from tests.comparing import collect_sorted_rows
from tests.llm import corpora


def brute_force(rows, width):
    def iter_substrings(text):
        data = (text or "").encode()
        return enumerate(
            data[pos : pos + width] for pos in range(len(data) - width + 1)
        )

    min_id_by_substring = {}
    for doc_id, text in reversed(corpora.in_order(rows)):
        if doc_id is not None:
            min_id_by_substring.update(
                (substring, doc_id) for _, substring in iter_substrings(text)
            )
    results = []
    for doc_id, text in rows:
        data, removed_positions = (text or "").encode(), set()
        for pos, substring in iter_substrings(text):
            if doc_id is not None and min_id_by_substring[substring] < doc_id:
                removed_positions.update(range(pos, pos + width))
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        num_spans = sum(pos - 1 not in removed_positions for pos in removed_positions)
        results.append(
            (doc_id, len(data), len(removed_positions), num_spans, kept_bytes)
        )
    return corpora.in_order(results)


@pytest.mark.parametrize(
    "width, shard_bytes",
    [(50, suffix_dedup.SHARD_BYTES), (50, 300), (11, 5_000)],
    ids=["one shard", "merged shards and crowded anchors", "short strings"],
)
def test_deduplication_matches_brute_force(spark, either_route, width, shard_bytes):
    rows = (
        corpora.generate_duplicate_corpus(seed=width)
        + corpora.generate_edge_case_rows()
    )
    documents_df = corpora.create_documents_df(spark, rows)
    result = suffix_dedup.remove_repeated_bytes(
        documents_df, width, False, shard_bytes
    ).toArrow()
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert collect_sorted_rows(result, *columns) == brute_force(rows, width)
    corpora.assert_keeps_extra_columns(result)


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    # In UTF-8, é and ũ share their last byte; é and è share their first.
    documents_df = corpora.create_documents_df(
        spark, [(1, "é12345678é"), (2, "ũ12345678è")]
    )
    for whole_characters, expected in ((False, b"\xc5\xa8"), (True, "ũè".encode())):
        result = suffix_dedup.remove_repeated_bytes(
            documents_df, 8, whole_characters=whole_characters
        )
        assert collect_sorted_rows(result, "doc_id", "kept_bytes")[1] == (2, expected)


def test_matches_respect_document_boundaries_and_minimum_length(spark):
    text = "".join(map(chr, range(48, 98)))
    rows = [(1, text[:25]), (2, text[25:]), (3, text[:49] + "!"), (4, text), (5, text)]
    result = suffix_dedup.remove_repeated_bytes(
        corpora.create_documents_df(spark, rows).coalesce(1)
    )
    assert collect_sorted_rows(result, "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 50),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        suffix_dedup.remove_repeated_bytes(
            corpora.create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(
        collect_sorted_rows(DOCUMENTS.read(spark, small_dir), "doc_id", "text"), 50
    )
    hashed_rows = [(*row[:-1], hashlib.sha256(row[-1]).hexdigest()) for row in expected]
    assert (
        collect_sorted_rows(suffix_dedup.suffix_array_dedup(spark, small_dir))
        == hashed_rows
    )
