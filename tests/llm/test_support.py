"""Test array helpers, word splitting, suffix arrays and the compact shuffle against pure Python."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm.support import arrays, corpus, parcels, sieve, spans
from haulhouse.llm.support.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    build_suffix_array,
)
from haulhouse.llm.support.texts import Texts, split_text_batches
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

property_test_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.none() | st.text("aB \n\t\x00é語", max_size=40), max_size=8
)


@property_test_settings
@given(texts_strategy)
def test_words_are_split_joined_and_hashed_bytewise(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).lowered().words()
    expected = [corpora.split_words(corpora.lowered(text)) for text in texts]
    assert words.joined().to_pylist() == [
        " ".join(doc_words).encode() for doc_words in expected
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_batches_are_split_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 90, None, "b" * 500, "c", "d"]})
    split_batches = [
        part["text"].to_pylist() for part in split_text_batches([batch], max_bytes=100)
    ]
    assert split_batches == [["a" * 90], [None, "b" * 500], ["c", "d"]]


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(input_spans):
    group_ids, starts, lengths = np.array(input_spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(group_ids, starts, starts + lengths)))
    covered = [
        (group_id, pos) for group_id, start, end in merged for pos in range(start, end)
    ]
    assert covered == sorted(
        {
            (group_id, pos)
            for group_id, start, n in input_spans
            for pos in range(start, start + n)
        }
    )
    assert all((group_id, end) not in covered for group_id, _, end in merged)


@property_test_settings
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    indices = arrays.KeyIndex.of(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@property_test_settings
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"abaababaabaab"]), min_size=1
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == [0, *lcp_lengths]


def test_rejects_oversized_shard():
    with pytest.raises(ValueError, match="at most"):
        build_suffix_array(np.zeros(MAX_SHARD_BYTES + 1, np.uint8))


def test_shared_features_report_count_and_min_doc_id(spark, either_route):
    def extract_word_features(texts):
        words = texts.words()
        return (
            arrays.sizes_to_group_ids(words.counts),
            words.hashes(),
            arrays.concat_ranges(0, words.counts),
        )

    rows = corpora.generate_duplicate_corpus(seed=1, count=30)
    documents_df = corpus.select_text_with_id(corpora.create_documents_df(spark, rows))
    shared_df = sieve.find_shared_features(
        documents_df, extract_word_features, 20 * sieve.ENTRIES_PER_BUCKET
    )

    occurrences = [
        (doc_id, pos, word)
        for doc_id, text in rows
        for pos, word in enumerate(corpora.split_words(text))
    ]
    word_counts = Counter(word for _, _, word in occurrences)
    min_id_by_word = {
        word: doc_id for doc_id, _, word in sorted(occurrences, reverse=True)
    }
    expected = [
        (doc_id, pos, word_counts[word], min_id_by_word[word])
        for doc_id, pos, word in occurrences
        if word_counts[word] > 1
    ]
    assert collect_sorted_rows(shared_df) == sorted(expected)


def test_duplicates_are_combined_before_bucket_processing(spark, monkeypatch):
    def emit_passages(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                passage = {"start": [0], "length": [4], "content": [b"same"]}
                yield np.zeros(1, np.int64), corpus.select_columns(
                    batch, corpus.DOCUMENT_KEY, [row_index]
                ) | passage

    def assert_deduplicated(bucket):
        assert bucket["doc_id"].to_pylist() == [0]
        return np.zeros((3, 0), np.int64)

    monkeypatch.setattr(parcels, "GATHERED_BYTES", 400)
    documents_df = corpus.select_text_with_id(
        corpora.create_documents_df(
            spark, [(doc_id, "same") for doc_id in range(1_000)]
        )
    )
    spans_df = spans.find_repeated_spans(
        documents_df, emit_passages, 5, assert_deduplicated, precedence=["doc_id"]
    )
    assert collect_sorted_rows(spans_df, "doc_id") == [
        (doc_id,) for doc_id in range(1, 1_000)
    ]
