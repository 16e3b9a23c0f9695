"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length chunks plus a remainder. Chunks
are distributed evenly across partitions. Each task assigns its chunks, longest first, to the open
sequence with the least free space that still fits them (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024).
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from haulhouse import settings
from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import select_columns
from haulhouse.llm.support.texts import Texts, slice_bytes, split_text_batches
from haulhouse.shipping import ship_package

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

# Bounds on the text size per packing task. Even the minimum leaves almost no unused capacity.
MIN_GROUP_BYTES = 64 << 20
MAX_GROUP_BYTES = 1 << 30

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_REMEMBERED_WORDS = 2_000_000
_MAX_CACHED_IDS = 12_000_000


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split it into chunks of at most `capacity` tokens.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32). A
    null or empty text produces only the EOS token. Duplicate rows and rows with a null id are kept,
    and other columns are ignored. The tokenizer file only needs to exist on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
            _SerializedTokenizer(file.read())
        )

    def chunk_batches(batches):
        encoder = broadcast_tokenizer.value.encoder
        for batch in split_text_batches(batches):
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            doc_lengths = counts + 1
            n_chunks = -(-doc_lengths // capacity)
            rows = arrays.sizes_to_group_ids(n_chunks)
            starts = capacity * arrays.concat_ranges(0, n_chunks)
            lengths = np.minimum(doc_lengths[rows] - starts, capacity)
            byte_offsets = _TOKEN_ID_DTYPE.itemsize * (
                arrays.sizes_to_bounds(doc_lengths)[rows] + starts
            )
            yield select_columns(batch, ["doc_id"], rows) | {
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "ids": slice_bytes(
                    ids.view(np.uint8),
                    byte_offsets,
                    byte_offsets + _TOKEN_ID_DTYPE.itemsize * lengths,
                ),
            }

    return corpus.map_batches(
        documents.select("doc_id", "text"), chunk_batches, _CHUNK_SCHEMA
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack chunks in `groups` partitions, adding each chunk's `sequence_id` and token `offset`.

    Ties on `length` are broken by `doc_id` and `start`. Sequence ids are not contiguous.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches):
        sequences = OpenSequences(
            capacity, first_id=TaskContext.get().partitionId() << 32
        )
        for batch in batches:
            assignments = np.array(
                [sequences.place(n) for n in batch["length"].to_pylist()], np.int64
            )
            columns = [*batch.columns, *assignments.reshape(-1, 2).T]
            yield pa.record_batch(columns, names=schema.names)

    ship_package(chunks.sparkSession)
    partitioned = chunks.repartition(groups).sortWithinPartitions(
        desc("length"), "doc_id", "start"
    )
    return partitioned.mapInArrow(pack_partition, schema)


def estimate_packing_groups(documents: DataFrame) -> int:
    """Estimate the number of packing partitions from the total text size."""
    total_bytes = corpus.total_text_bytes(documents)
    shuffle_partitions = settings.get_shuffle_partitions(documents.sparkSession)
    return max(
        1 + total_bytes // MAX_GROUP_BYTES,
        min(1 + total_bytes // MIN_GROUP_BYTES, shuffle_partitions),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Chunk documents with `tokenize_and_chunk` and pack them with `assign_chunks_to_sequences`."""
    chunks = tokenize_and_chunk(documents, tokenizer_file, capacity, eos_id)
    return assign_chunks_to_sequences(
        chunks, estimate_packing_groups(documents), capacity
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids`, `n_tokens` before padding and its chunks' `doc_ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        rpad(
            ids, (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"), pad_bytes
        ).alias("ids"),
    )


def default_tokenizer() -> str:
    """Return the path to the word-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token ids."""
    documents = corpus.read_documents(spark, data_dir)
    chunks = tokenize_and_chunk(documents, default_tokenizer()).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(chunks, estimate_packing_groups(documents))


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Each node records whether any sequence's remaining capacity falls in its range, so a best-fit
    lookup takes one traversal up and down the tree regardless of the number of open sequences.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence and return the sequence id and offset."""
        remaining = self._tightest(length)
        if remaining is None:
            remaining = self._capacity
            sequence_id = self._next_id
            self._next_id += 1
        else:
            sequence_id = self._with_room[remaining].pop()
            self._update(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._update(remaining - length)
        return sequence_id, self._capacity - remaining

    def _tightest(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._occupied[2 * node])
        return node - self._leaves

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        occupied = bool(self._with_room[remaining])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            node, occupied = node // 2, occupied or self._occupied[node ^ 1]


class TextEncoder:
    """Encodes whole texts as token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        strings = [
            text.decode(errors="replace")
            for text in Texts.of(texts).to_arrow().to_pylist()
        ]
        ids, counts = [], []
        for encoding in self._tokenizer.encode_batch_fast(
            strings, add_special_tokens=False
        ):
            ids += encoding.ids
            counts.append(len(encoding))
        return np.array(ids, _TOKEN_ID_DTYPE), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, for tokenizers that use whitespace only as a delimiter."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._forget(0)

    def _forget(self, min_capacity: int) -> None:
        self._room = max(min_capacity, _REMEMBERED_WORDS)
        self._known = arrays.KeyIndex(self._room)
        self._bounds = np.zeros(self._room + 1, np.int64)
        self._ids = bytearray()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(texts).words()
        hashes = words.hashes()
        n_cached = self._known.size
        if (
            n_cached + len(hashes) > self._room
            or self._bounds[n_cached] > _MAX_CACHED_IDS
        ):
            self._forget(len(hashes))
        cache_indices = self._known.find(hashes)

        misses = np.flatnonzero(cache_indices < 0)
        n_cached = self._known.size
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, counts = super().encode(words.to_arrow(misses[first_indices]))
        self._bounds[n_cached + 1 : n_cached + 1 + len(new_hashes)] = self._bounds[
            n_cached
        ] + np.cumsum(counts)
        self._ids += ids.tobytes()
        cache_indices[misses] = self._known.add(new_hashes)[inverse]

        starts = self._bounds[cache_indices]
        counts = self._bounds[1:][cache_indices] - starts
        ids = np.frombuffer(self._ids, _TOKEN_ID_DTYPE)[
            arrays.concat_ranges(starts, counts)
        ]
        return ids, arrays.group_sums(counts, words.bounds)


@dataclass
class _SerializedTokenizer:
    """A JSON-serialized tokenizer. Workers cache its encoder while tasks use the broadcast."""

    text: str

    @cached_property
    def encoder(self) -> TextEncoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A vocabulary with an end-of-word suffix does not need to encode whitespace between words.
        end_of_word_suffix = json.loads(self.text)["model"].get("end_of_word_suffix")
        drops_whitespace = not tokenizer.encode(
            " \t\n\v\f\r", add_special_tokens=False
        ).ids
        return (
            WordEncoder if end_of_word_suffix and drops_whitespace else TextEncoder
        )(tokenizer)
