"""Corpus input tables, document keys, and helpers for Arrow UDFs and materialization."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulhouse.llm.support.texts import split_text_batches
from haulhouse.shipping import ship_package
from haulhouse.sources.inputs import InputTable
from haulhouse.storage.scratch import materialize, scratch_scope

DOCUMENTS = InputTable(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
LABELS = InputTable("labels", "doc_id long, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id long, text string")
PAGES = InputTable("pages", "page_id long, url string, html string")

# The same id can appear with different texts, so the key combines the id with a hash of the text.
DOCUMENT_KEY = ["doc_id", "variant"]

Columns = Mapping[str, object]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Repartition if there are few files, as each may be a single row group."""
    documents = DOCUMENTS.read(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(documents.inputFiles()) < parallelism / 2
        and documents.rdd.getNumPartitions() <= parallelism
    ):
        return documents.repartition(parallelism, "doc_id")
    return documents


def select_keyed_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `variant`, `text` and any extra columns."""
    key_columns = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "variant"
    )
    return documents.select(*key_columns, "text", *extra_columns)


def select_text_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and `text` from rows with a non-null id."""
    return select_keyed_text(documents).filter("doc_id IS NOT NULL")


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per document key, to `documents`.

    Result columns are null for unmatched documents and replace input columns of the same name.
    """
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    left_variant, right_id, right_variant = (_temp_column_name() for _ in range(3))
    left = documents.drop(*result_columns).withColumn(left_variant, xxhash64("text"))
    right = results.withColumnsRenamed({"doc_id": right_id, "variant": right_variant})
    same_id = col("doc_id").eqNullSafe(col(right_id))
    joined = left.join(
        right, same_id & (col(left_variant) == col(right_variant)), "left"
    )
    return joined.drop(left_variant, right_id, right_variant)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_name = _temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a bucket count."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any extra columns and returns a struct.

    `func` receives Arrow arrays holding a bounded amount of text and returns named columns.
    """
    arrow_schema = _arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        names = ["text", *map(str, range(1, len(columns)))]
        with lean_memory():
            batches = split_text_batches([pa.record_batch(list(columns), names=names)])
            results = [
                _to_record_batch(func(*batch.columns), arrow_schema)
                for batch in batches
            ]
            return pa.concat_batches(results).to_struct_array()

    ship_package(SparkSession.active())
    # Mark as nondeterministic so filter pushdown does not cause the UDF to be evaluated twice.
    return arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields named NumPy or Arrow columns."""
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_memory():
            yield from filter(
                len,
                (_to_record_batch(columns, arrow_schema) for columns in func(batches)),
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    groups: GroupedData,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` with a function that yields named columns. Group size must be bounded."""
    arrow_schema = _arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        results = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches(
            [_to_record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    ship_package(groups.session)
    return groups.applyInArrow(apply, schema)


@contextmanager
def lean_memory() -> Iterator[None]:
    """Share one heap between Arrow and NumPy and trim it on exit, since workers are reused."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        with suppress(OSError, AttributeError):
            ctypes.CDLL("libc.so.6").malloc_trim(0)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    # Spark strings may contain invalid UTF-8, which a safe cast would reject.
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(
        schema, safe=False
    )


def select_columns(
    batch: pa.RecordBatch, names: Iterable[str], row_indices=None
) -> dict[str, pa.Array]:
    """Select columns from a batch by name, optionally taking only the given row indices."""
    return {
        name: batch[name] if row_indices is None else batch[name].take(row_indices)
        for name in names
    }


def compute_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the small result of a large computation and delete its intermediate files."""
    with scratch_scope(spark) as materialize_result:
        return materialize_result(compute())


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its upstream shuffle files."""
    return materialize(df, free_shuffles=True)
