"""Test word-window deduplication against a brute-force search and the reference SQL."""

import numpy as np
import pyarrow as pa
import pytest

from haulhouse.llm import substrings
from haulhouse.llm.support.texts import Texts
from tests.comparing import assert_matches_sql_definition, collect_sorted_rows
from tests.llm import corpora


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in corpora.in_order(set(rows)):
        words, removed_positions = corpora.split_words(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, text] = (doc_id, len(words), len(removed_positions), kept_text)
    return corpora.in_order(results[row] for row in rows)


@pytest.mark.parametrize(
    "window, bucket_bytes",
    [(20, substrings.BUCKET_BYTES), (20, 400), (3, 20_000)],
    ids=["one bucket", "crowded minimisers", "short window"],
)
def test_deduplication_matches_brute_force(spark, either_route, window, bucket_bytes):
    rows = (
        corpora.generate_duplicate_corpus(seed=window)
        + corpora.generate_edge_case_rows()
    )
    documents_df = corpora.create_documents_df(spark, rows)
    result = substrings.remove_repeated_windows(
        documents_df, window, 4, bucket_bytes
    ).toArrow()
    columns = ("doc_id", "n_words", "n_removed", "kept_text")
    assert collect_sorted_rows(result, *columns) == brute_force(rows, window)
    corpora.assert_keeps_extra_columns(result)


def test_reports_removed_word_spans(spark):
    rows = [(1, "a b c d"), (2, "x a b c y b c d"), (3, "p q r p q r p")]
    result = substrings.remove_repeated_windows(
        corpora.create_documents_df(spark, rows), window=3
    )
    spans = {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in result.collect()
    }
    assert spans == {1: [], 2: [(1, 4), (5, 8)], 3: [(3, 7)]}


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    words = Texts.of(pa.array(["a b c a b", "c a d"])).words()
    windows = substrings._Windows(
        words, substrings._MinimiserScheme(window=2, minimiser=1)
    )
    monkeypatch.setattr(windows, "hashes", lambda: np.zeros(6, np.uint64))
    assert windows.earliest_equal().tolist() == [0, 1, 2, 0, 2, 5]


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_repeated_windows(
            corpora.create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql_definition(
        substrings.substring_dedup(spark, small_dir), "substring_dedup", small_dir
    )
