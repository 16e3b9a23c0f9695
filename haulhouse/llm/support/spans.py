"""Compare passages within buckets to find the duplicate spans to remove from documents."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    shiftleft,
    shiftright,
    struct,
    transform,
)

from haulhouse.llm.support import arrays
from haulhouse.llm.support.corpus import DOCUMENT_KEY, Columns, select_columns
from haulhouse.llm.support.parcels import Exchange, MapFn
from haulhouse.llm.support.texts import flatten_list_column

SPANS_TYPE = "array<struct<start: int, end: int>>"

# A null `content` marks a resolved passage, which is already known to be a full duplicate.
PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "content": pa.binary(),
    }
)
POSITION_KEY = (*DOCUMENT_KEY, "start")
_SPAN_SCHEMA = "doc_id long, variant long, start long, end long"

# Returns the row index, start and end of each duplicate span, with offsets relative to its passage.
SpanDetector = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_repeated_spans(
    documents: DataFrame,
    send: MapFn,
    num_buckets: int,
    detect_spans: SpanDetector,
    precedence: Sequence[str],
) -> DataFrame:
    """Shuffle passages to buckets, detect duplicates, and return each document's `removed_spans`.

    Passages are ordered by `precedence`, the leading columns of `POSITION_KEY`. One that is
    combined with an earlier exact copy is marked as a duplicate and skips `detect_spans`. The size
    of each list is bounded by the document's length, and its spans may overlap.
    """

    def emit_spans(passages: pa.RecordBatch) -> Iterator[Columns]:
        resolved = passages.filter(passages["content"].is_null())
        unresolved = passages.drop_null()
        yield select_columns(resolved, POSITION_KEY) | {
            "end": pc.add(resolved["start"], resolved["length"])
        }
        if len(unresolved):
            rows, starts, ends = detect_spans(unresolved)
            offsets = unresolved["start"].to_numpy()[rows]
            yield select_columns(unresolved, DOCUMENT_KEY, rows) | {
                "start": offsets + starts,
                "end": offsets + ends,
            }

    def unpack_span(span: Column) -> Column:
        start = shiftright(span, 32)
        end = span.bitwiseAND((1 << 32) - 1)
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    exchange = Exchange(
        PASSAGE_SCHEMA, num_buckets, partial(settle_copies, precedence=precedence)
    )
    spans_df = exchange.run(documents, send, emit_spans, _SPAN_SCHEMA)
    packed_spans = collect_set(shiftleft("start", 32) + col("end"))
    return spans_df.groupBy(*DOCUMENT_KEY).agg(
        transform(packed_spans, unpack_span).alias("removed_spans")
    )


def settle_copies(
    passages: pa.RecordBatch, precedence: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Deduplicate rows and null later copies' `content`. Return the batch and its resolved mask."""
    content_ids = (
        passages["content"].dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    duplicate_rows = np.flatnonzero(
        (content_ids > 0) & (np.bincount(content_ids)[content_ids] > 1)
    )
    keys = [content_ids, *(passages[name].to_numpy() for name in POSITION_KEY)]
    duplicate_rows = duplicate_rows[
        np.lexsort([key[duplicate_rows] for key in reversed(keys)])
    ]
    keys = [key[duplicate_rows] for key in keys]
    ranks = np.cumsum(arrays.changes(*keys[: 1 + len(precedence)]))

    is_resolved, keep_mask = content_ids == 0, np.ones(len(content_ids), bool)
    is_resolved[duplicate_rows] = ranks > np.maximum.accumulate(
        ranks * arrays.changes(keys[0])
    )
    keep_mask[duplicate_rows] = arrays.changes(*keys)
    rows, is_resolved = np.flatnonzero(keep_mask), is_resolved[keep_mask]
    columns = {
        name: column.take(
            pa.array(rows, mask=is_resolved if name == "content" else None)
        )
        for name, column in zip(passages.schema.names, passages.columns)
    }
    return pa.record_batch(columns), is_resolved


@dataclass(frozen=True)
class Spans:
    """Sorted spans for `count` rows. Spans within a row are neither overlapping nor adjacent."""

    count: int
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Spans":
        """Merge the overlapping or adjacent spans in each row of a list column."""
        rows, spans = flatten_list_column(column)
        starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        return cls(len(column), *arrays.merge_spans(rows, starts, ends))

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each row."""
        return np.bincount(self.rows, minlength=self.count)

    def cover(self, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of covered positions for rows concatenated at the offsets in `bounds`."""
        offsets = bounds[self.rows]
        return arrays.spans_to_mask(
            bounds[-1], offsets + self.starts, offsets + self.ends
        )

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one list of spans per row."""
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return pa.ListArray.from_arrays(arrays.sizes_to_bounds(self.counts), spans)
