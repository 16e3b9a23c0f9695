"""Shuffle large numbers of small records into buckets as a few compressed rows.

Each shuffled row costs tens of bytes and about a microsecond, which is too expensive when a corpus
produces a record every few words. Each task therefore buffers its records and sends them through
Spark's shuffle as one block per bucket: a Zstandard-compressed Arrow batch in the `parcel` column.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from haulhouse import settings
from haulhouse.llm.support.arrays import changes, mix64, find_runs
from haulhouse.llm.support.corpus import DOCUMENT_KEY, Columns, map_batches

# With more target buckets than this, a task's blocks would be too small to compress well.
FAN_OUT = 2048
GATHERED_BYTES = 24 << 20

Batches = Iterator[pa.RecordBatch]
MapFn = Callable[[Batches], Iterable[tuple[np.ndarray, Columns]]]
CombineFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]
ReduceFn = Callable[[pa.RecordBatch], Iterable[Columns]]

_BUCKETS_PER_TASK = 32
_SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"


@dataclass(frozen=True)
class Exchange:
    """A shuffle that hash-partitions records of the given schema into `buckets` buckets.

    `combine` pre-aggregates buffered records at each stage. It returns the records and a mask of
    those it has resolved. Resolved records no longer need to be co-located by key and are
    distributed evenly, so a hot key shrinks at every stage and never exhausts a worker's memory.

    With more than `FAN_OUT` buckets, records are first shuffled to bucket ranges and repacked
    there, as in a radix sort. Each range is salted over as many groups as it has buckets.
    """

    record: pa.Schema
    buckets: int
    combine: CombineFn
    gathered_bytes: int = field(default_factory=lambda: GATHERED_BYTES)

    def run(
        self, documents: DataFrame, send: MapFn, receive: ReduceFn, schema: str
    ) -> DataFrame:
        """Run the shuffle and return the rows that `receive` produces for each bucket.

        `send` maps a partition of documents to pairs of shuffle keys and records. Unresolved
        records with the same key, any 64-bit integer, reach `receive` together. Partitions are
        sorted first, so a retried task emits exactly the same blocks.
        """
        min_partitions = math.ceil(self.buckets / _BUCKETS_PER_TASK)
        num_partitions = max(
            settings.get_shuffle_partitions(documents.sparkSession), min_partitions
        )
        widths = [1]
        while widths[0] * FAN_OUT < self.buckets:
            widths.insert(0, widths[0] * FAN_OUT)

        dispatch = partial(self._dispatch, send=send, width=widths[0])
        blocks_df = map_batches(
            documents.sortWithinPartitions(*DOCUMENT_KEY),
            dispatch,
            _SHUFFLE_BLOCK_SCHEMA,
        )
        for wider, width in pairwise(widths):
            checksum = xxhash64("parcel")
            salted_df = blocks_df.repartition(
                num_partitions, "bucket", pmod(checksum, wider)
            )
            relay = partial(self._relay, wider=wider, width=width)
            blocks_df = map_batches(
                salted_df.sortWithinPartitions("bucket", checksum),
                relay,
                _SHUFFLE_BLOCK_SCHEMA,
            )
        shuffled_df = blocks_df.repartition(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        return map_batches(shuffled_df, partial(self._deliver, receive=receive), schema)

    @property
    def _addressed(self) -> pa.Schema:
        return self.record.append(pa.field("bucket", pa.int64()))

    def _dispatch(self, batches: Batches, send: MapFn, width: int) -> Iterator[Columns]:
        records = (
            pa.record_batch(
                {**columns, "bucket": mix64(shuffle_keys) % self.buckets},
                self._addressed,
            )
            for shuffle_keys, columns in send(batches)
        )
        return self._pack(records, self.buckets, width)

    def _relay(self, batches: Batches, wider: int, width: int) -> Iterator[Columns]:
        return self._pack(
            (records for _, records in self._unpack(batches)), wider, width
        )

    def _deliver(self, batches: Batches, receive: ReduceFn) -> Iterator[Columns]:
        for _, blocks in groupby(self._unpack(batches), itemgetter(0)):
            chunks = _coalesce_batches(
                (records for _, records in blocks), self.gathered_bytes
            )
            buffered = next(chunks)
            for chunk in chunks:
                buffered, is_resolved = self.combine(
                    pa.concat_batches([buffered, chunk])
                )
                yield from receive(buffered.filter(is_resolved))
                buffered = buffered.filter(~is_resolved)
            yield from receive(buffered)

    def _pack(self, batches: Batches, wider: int, width: int) -> Iterator[Columns]:
        """Pack records from ranges of `wider` buckets into blocks for ranges of `width` buckets."""
        compressor = zstandard.ZstdCompressor(level=1)
        for records, is_resolved in map(
            self.combine, _coalesce_batches(batches, self.gathered_bytes)
        ):
            buckets = records["bucket"].to_numpy().copy()
            salts = (mix64(np.flatnonzero(is_resolved)) % wider).view(np.int64)
            buckets[is_resolved] += salts - buckets[is_resolved] % wider
            records = records.set_column(len(self.record), "bucket", pa.array(buckets))
            order = np.argsort(buckets // width, kind="stable")
            targets = buckets[order] // width
            run_starts, run_sizes = find_runs(changes(targets))
            blocks = [
                compressor.compress(
                    records.take(order[start : start + size]).serialize()
                )
                for start, size in zip(run_starts, run_sizes)
            ]
            yield {
                "bucket": targets[run_starts],
                "parcel": pa.array(blocks, pa.binary()),
            }

    def _unpack(self, batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        decompressor = zstandard.ZstdDecompressor()
        schema = self._addressed
        for batch in batches:
            for bucket, block in zip(batch["bucket"].to_pylist(), batch["parcel"]):
                payload = pa.py_buffer(decompressor.decompress(block.as_buffer()))
                yield bucket, pa.ipc.read_record_batch(payload, schema)


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach `min_bytes`. The last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            coalesced = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield coalesced
    if buffered:
        yield pa.concat_batches(buffered)
