"""Test sequence packing with an exact round trip and against a naive best-fit search."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from haulhouse.llm import packing
from haulhouse.llm.support.corpus import DOCUMENTS
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

EDGE_CASE_TEXT = "It's <|endoftext|> ΟΔΟΣ é ́a İ 1'000 'll x y \x85 a<|startoftext|>b"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def pieces_of(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [
            packing.EOS_TOKEN_ID
        ]
        for start in range(0, len(token_ids), capacity):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def get_bin_sizes(assignments):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        assignments, "sequence_id", "offset", "length"
    ):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    return list(bin_sizes.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_without_gaps(spark, name):
    tokenizer_path = str(Path(packing.default_tokenizer()).with_name(name))
    rows = (
        corpora.generate_duplicate_corpus(seed=1)
        + corpora.generate_edge_case_rows()
        + [(5_000, EDGE_CASE_TEXT)]
    )
    chunks_df = packing.tokenize_and_chunk(
        corpora.create_documents_df(spark, rows), tokenizer_path, capacity=256
    )
    assignments = packing.assign_chunks_to_sequences(
        chunks_df, groups=3, capacity=256
    ).toArrow()
    expected = corpora.in_order(
        pieces_of(Tokenizer.from_file(tokenizer_path), rows, 256)
    )
    assert (
        collect_sorted_rows(
            assignments, "doc_id", "start", "length", "doc_tokens", "ids"
        )
        == expected
    )
    assert max(get_bin_sizes(assignments)) == 256


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_open_sequences_selects_best_fit(capacity):
    rng = random.Random(capacity)
    sequences = packing.OpenSequences(capacity)
    free_space = {}
    for length in (rng.randint(1, capacity) for _ in range(600)):
        best_fit = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence_id, offset = sequences.place(length)
        assert free_space.get(sequence_id, capacity) == best_fit == capacity - offset
        free_space[sequence_id] = best_fit - length


def test_word_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 100)
    encoder = packing.WordEncoder(tokenizer)
    for _, text in corpora.generate_duplicate_corpus(seed=2, count=30):
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer):
    rows = [(1, "a a a a"), (2, "a a a"), (3, "a")]
    packed_df = packing.pack_documents(
        corpora.create_documents_df(spark, rows),
        packing.default_tokenizer(),
        capacity=8,
    )
    sequences = collect_sorted_rows(
        packing.assemble_sequences(packed_df, capacity=8, pad_id=9), "doc_ids", "ids"
    )
    (a,) = tokenizer.encode("a").ids
    assert [
        (doc_ids, np.frombuffer(token_bytes, "<u4").tolist())
        for doc_ids, token_bytes in sequences
    ] == [
        ([1, 3], [a, a, a, a, 1, a, 1, 9]),
        ([2], [a, a, a, 1]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_documents(
            corpora.create_documents_df(spark, []), packing.default_tokenizer()
        ).collect()
        == []
    )


def test_job_checksums_every_chunk_and_packs_efficiently(spark, medium_dir, tokenizer):
    plan = packing.packing_plan(spark, medium_dir).toArrow()
    rows = collect_sorted_rows(DOCUMENTS.read(spark, medium_dir), "doc_id", "text")
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for chunk in pieces_of(tokenizer, rows, 2048)
    ]
    assert (
        collect_sorted_rows(
            plan, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
        == expected
    )
    assert np.mean(get_bin_sizes(plan)) > 0.99 * 2048
