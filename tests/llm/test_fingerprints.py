"""Test the structure and locality of locally consistent parsing, and the resulting fingerprints."""

import random

import numpy as np
import pyarrow as pa
import pytest

from haulhouse.llm import fingerprints
from haulhouse.llm.support.texts import Texts
from tests.comparing import collect_sorted_rows
from tests.llm import corpora


def reference_block_starts(symbols):
    colours = list(symbols)
    for _ in range(4):
        differences = [1] + [
            previous ^ current for previous, current in zip(colours, colours[1:])
        ]
        bits = [
            (difference & -difference).bit_length() - 1 for difference in differences
        ]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    assert max(colours) < 6
    interior_indices = range(2, len(colours) - 1)
    return [0] + [
        i for i in interior_indices if colours[i - 1] > colours[i] < colours[i + 1]
    ]


@pytest.mark.parametrize(
    "text", ["a", "ab", "aaaa", "ab" * 50, "Mississippi missions " * 9 + "é"]
)
def test_parse_levels_match_reference_coin_tossing(text):
    symbols, starts = list(text.encode()), list(range(len(text.encode())))
    for level in fingerprints.parse_levels(Texts.of(pa.array([text]))):
        run_starts = [
            i for i in range(len(symbols)) if i == 0 or symbols[i] != symbols[i - 1]
        ]
        boundaries = [
            run_starts[i]
            for i in reference_block_starts([symbols[i] for i in run_starts])
        ]
        assert level.starts.tolist() == [starts[i] for i in boundaries]
        phrases = [
            tuple(symbols[start:end])
            for start, end in zip(boundaries, [*boundaries[1:], None])
        ]
        symbols, starts = level.names.tolist(), level.starts.tolist()
        assert len(set(zip(phrases, symbols))) == len(set(phrases)) == len(set(symbols))
    assert len(symbols) == 1


def test_interior_phrases_are_shift_invariant(spark):
    rng = random.Random(1)
    passage = " ".join(corpora.generate_words(rng, 600))
    rows = [
        (n, "".join(rng.choices("abc ", k=n)) + passage + "!" * n) for n in range(9)
    ]
    phrases_df = fingerprints.extract_phrase_signatures(
        corpora.create_documents_df(spark, rows), min_level=1
    )
    interior_phrases = [set() for _ in rows]
    for offset, level, signature, start, end in collect_sorted_rows(
        phrases_df.filter("level <= 4")
    ):
        if 1_000 < start - offset < len(passage.encode()) - 1_000:
            interior_phrases[offset].add(
                (level, signature, start - offset, end - offset)
            )
    assert {level for level, *_ in interior_phrases[0]} == {1, 2, 3, 4}
    assert all(phrases == interior_phrases[0] for phrases in interior_phrases)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    rows = corpora.generate_duplicate_corpus(seed=2) + corpora.generate_edge_case_rows()
    result = fingerprints.with_fingerprints(
        corpora.create_documents_df(spark, rows + rows[::-1])
    ).toArrow()
    pairs = {
        (text or "", digest)
        for text, digest in collect_sorted_rows(result, "text", "fingerprint")
    }
    root_hashes = {digest[:16] for _, digest in pairs}
    assert len(pairs) == len(root_hashes) == len({text or "" for _, text in rows})
    corpora.assert_keeps_extra_columns(result)


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = fingerprints.estimate_similarity(
        *map(fingerprints.fingerprint, pairs_df.columns)
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("shared", [0, 250, 500, 900])
def test_similarity_approximates_shared_fraction(spark, shared):
    rng, pairs = random.Random(shared), []
    for _ in range(20):
        shared_words, prefix, suffix = (
            corpora.generate_words(rng, n) for n in (shared, *[1_000 - shared] * 2)
        )
        pairs.append((" ".join(prefix + shared_words), " ".join(shared_words + suffix)))
    assert np.mean(compute_similarities(spark, pairs)) == pytest.approx(
        shared / (2_000 - shared), abs=0.06
    )


def test_similarity_handles_edge_cases(spark):
    assert compute_similarities(
        spark, [(None, ""), ("a", "a"), ("", "a"), ("a", "b")]
    ) == [1, 1, 0, 0]
    nulls_df = spark.createDataFrame([(None, None)], "one string, other string")
    assert collect_sorted_rows(
        nulls_df.select(fingerprints.estimate_similarity("one", "other"))
    ) == [(None,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprints.with_fingerprints(corpora.create_documents_df(spark, [])).collect()
        == []
    )
    assert (
        fingerprints.extract_phrase_signatures(
            corpora.create_documents_df(spark, [(1, None)])
        ).collect()
        == []
    )
