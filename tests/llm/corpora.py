"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = ("ka", "lo", "Mi", "né", "ru", "Ös", "ti", "語", "wa", "zebrafish")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "variant",
    "key",
    "start",
    "size",
    "region",
    "bucket",
    "seed",
    "rest",
    "others",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def generate_duplicate_corpus(seed: int, count: int = 120) -> Rows:
    """Generate unique texts, exact and near-duplicates, and shared passages, with random IDs."""
    rng = random.Random(seed)
    passages = [generate_words(rng, length) for length in (7, 19, 20, 21, 60)]
    texts = [generate_words(rng, 80)]
    while len(texts) < count:
        padding = generate_words(rng, rng.randint(0, 40)), generate_words(
            rng, rng.randint(0, 40)
        )
        texts.append(
            rng.choice(
                [
                    generate_words(rng, rng.randint(1, 150)),
                    apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)),
                    padding[0] + rng.choice(passages) * rng.randint(1, 2) + padding[1],
                ]
            )
        )
    doc_ids = rng.sample(range(1_000), count)
    separators = (" ", " ", " ", "\n", " \t")
    return [
        (doc_id, rng.choice(separators).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]


def generate_edge_case_rows(seed: int = 0) -> Rows:
    """Generate nulls, blanks, long and periodic texts, extreme IDs, and duplicate rows and IDs."""
    rng = random.Random(seed)
    shared_text = " ".join(generate_words(rng, 45))
    long_text = " ".join(generate_words(rng, 6_000))
    return [
        (2_000, None),
        (2_001, ""),
        (2_002, " \t\r\n\v\f "),
        (2_003, "no break here \x00 \x1c 🙂"),
        (2_004, shared_text),
        (2_005, shared_text),
        (2_005, shared_text),
        (None, shared_text),
        (None, None),
        (2_006, " ".join(generate_words(rng, 30))),
        (2_006, " ".join(generate_words(rng, 30))),
        (2_006, ""),
        *[(2_007, " ".join(generate_words(rng, 30)))] * 3,
        (2_008, "ha " * 300),
        (2_009, "ha " * 90),
        (2_010, "x" * 5_000),
        (2_011, "x" * 70),
        (-(2**63), long_text),
        (2**63 - 1, long_text + " end"),
    ]


def create_documents_df(spark, rows: Rows) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        3
    )
    return documents_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def in_order(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_keeps_extra_columns(result) -> None:
    for name in CONFLICTING_COLUMNS:
        assert set(result[name].to_pylist()) <= {"mine"}
