"""Streaming sources backed by files or Kafka topics.

Both feed types expose the same declared columns, so jobs are independent of the source. JSON feeds
also preserve each row's extra fields as a JSON object in `undeclared`, so columns added to the
source table propagate without restarting the stream.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    element_at,
    format_string,
    from_json,
    get_json_object,
    inline,
    json_object_keys,
    lit,
    raise_error,
    split,
    substr,
    unix_millis,
    when,
)
from pyspark.sql.avro.functions import from_avro

from haulhouse.functions.payloads import evaluate_once, unknown_fields_json
from haulhouse.sources import schemas
from haulhouse.sources.schemas import UNDECLARED

# The schema registry wire format prefixes Avro messages with a magic byte and a 4-byte schema ID.
_REGISTRY_HEADER_BYTES = 5

_MESSAGE_KEY_SCHEMA = "trip_id bigint"
_MESSAGE_ENVELOPE_SCHEMA = f"op string, before struct<{schemas.TRIP}>, after struct<{schemas.TRIP}>, ts_ms bigint"
_PARTITIONS_PER_OFFSET = 1 << 16
_ROW_IMAGE_FIELDS = ("before", "after")
_JSON_OBJECT_TYPE = "map<string, variant>"
_FAIL_FAST_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


class Feed(Protocol):
    """A source of change data capture (CDC) streams."""

    def envelopes(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a stream of CDC envelopes."""

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a stream of flattened topic records."""


@dataclass(frozen=True)
class FileFeed:
    """A streaming source that reads a landing directory or a single file."""

    location: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(
        self, spark: SparkSession, schema: str, read_as: str | None = None
    ) -> DataFrame:
        """Read the files as a stream with the given schema."""
        reader = spark.readStream.format(read_as or self.file_format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        parent, sep, name = self.location.rstrip("/").rpartition("/")
        # Spark treats a plain path as a directory; a glob can match a directory or a single file.
        may_be_file = name.endswith(f".{self.file_format}")
        return reader.load(f"{parent}{sep}{{{name}}}" if may_be_file else self.location)

    def envelopes(self, spark: SparkSession) -> DataFrame:
        """Read the files as a stream of CDC envelopes."""
        if self.file_format != "json":
            return self.stream(spark, schemas.ENVELOPE)
        return self._json_lines(
            spark, _parse_json_envelope(col("value"), schemas.ENVELOPE)
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the files as a stream of flattened topic records."""
        if self.file_format != "json":
            return self.stream(spark, schemas.TOPIC_RECORD)
        record = _parse_json_record(
            col("value"), schemas.TOPIC_RECORD, schemas.TOPIC_FIELDS
        )
        return self._json_lines(spark, record)

    def raw_rows(self, spark: SparkSession) -> DataFrame:
        """Read the files as a stream of raw table rows."""
        return self.stream(spark, schemas.RAW_ROW)

    def _json_lines(self, spark: SparkSession, row_expr: Column) -> DataFrame:
        lines_df = self.stream(spark, "value string", read_as="text").filter(
            "trim(value) != ''"
        )
        return lines_df.select(inline(array(row_expr)))


@dataclass(frozen=True)
class KafkaFeed:
    """A source for Kafka topics named `<prefix>.<schema>.<table>`. Requires Spark's Kafka package.

    Keys and values are parsed as JSON, optionally wrapped as {"schema": ..., "payload": ...}. If
    `avro_schemas` provides a writer schema for "key" or "value", that column is decoded as Avro in
    the schema registry wire format, which requires Spark's Avro package. Any other message format
    fails the stream, since it would otherwise be mistaken for a tombstone.
    """

    servers: str
    topics: str
    avro_schemas: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def envelopes(self, spark: SparkSession) -> DataFrame:
        """Read the topics as a stream of CDC envelopes."""
        return self.decode_envelopes(self._messages(spark))

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the topics as a stream of flattened topic records."""
        return self.decode_records(self._messages(spark))

    def decode_envelopes(self, messages_df: DataFrame) -> DataFrame:
        """Decode Kafka messages into CDC envelopes.

        Tombstones have no value, so the source table and log position come from Kafka metadata.
        All messages for a trip share a partition, where offsets follow database log order.
        """
        json_expr = _parse_json_envelope(
            _extract_json_payload("value"), _MESSAGE_ENVELOPE_SCHEMA
        )
        topic_parts = split("topic", r"\.")
        return self._decoded(messages_df, json_expr, required="op").select(
            (col("offset") * _PARTITIONS_PER_OFFSET + col("partition")).alias(
                "log_position"
            ),
            "trip_id",
            *[f"content.{name}" for name in ("op", *_ROW_IMAGE_FIELDS)],
            element_at(topic_parts, -2).alias("source_schema"),
            element_at(topic_parts, -1).alias("source_table"),
            coalesce("content.ts_ms", unix_millis("timestamp")).alias("ts_ms"),
        )

    def decode_records(self, messages_df: DataFrame) -> DataFrame:
        """Decode Kafka messages into flattened records; tombstones keep only key and metadata."""
        json_expr = _parse_json_record(
            _extract_json_payload("value"), schemas.CHANGE, schemas.CHANGE_FIELDS
        )
        decoded_df = self._decoded(messages_df, json_expr, required="__deleted")
        return decoded_df.withColumn(
            "content", col("content").dropFields("trip_id")
        ).select(
            col("offset").alias("record_offset"),
            col("partition").cast("bigint").alias("topic_partition"),
            col("timestamp").alias("arrived_at"),
            "trip_id",
            "content.*",
        )

    def _messages(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics,
            "startingOffsets": "earliest",
            **self.options,
        }
        return spark.readStream.format("kafka").options(**options).load()

    def _decoded(
        self, messages_df: DataFrame, json_expr: Column, required: str
    ) -> DataFrame:
        """Decode key and value into `trip_id` and `content`, validating the `required` field."""
        key = self._part(
            "key",
            from_json(
                _extract_json_payload("key"), _MESSAGE_KEY_SCHEMA, _FAIL_FAST_OPTIONS
            ),
        )["trip_id"]
        content = col("content")
        is_valid = key.isNotNull() & (content.isNull() | content[required].isNotNull())
        error_template = (
            f"Message %d of %s/%d lacks trip_id in its key or {required} in its value"
        )
        error_expr = raise_error(
            format_string(error_template, "offset", "topic", "partition")
        )
        decoded_df = messages_df.withColumn(
            "content", evaluate_once(self._part("value", json_expr))
        )
        validated_key = when(is_valid, key).otherwise(error_expr)
        return decoded_df.withColumn("trip_id", evaluate_once(validated_key))

    def _part(self, col_name: str, json_expr: Column) -> Column:
        if col_name not in self.avro_schemas:
            return json_expr
        return from_avro(
            substr(col_name, lit(_REGISTRY_HEADER_BYTES + 1)),
            self.avro_schemas[col_name],
        )


def _extract_json_payload(col_name: str) -> Column:
    """Return the message key or value as a JSON string, removing any schema/payload wrapper."""
    json_col = col(col_name).cast("string")
    is_wrapped = array_sort(json_object_keys(json_col)) == lit(["payload", "schema"])
    return when(is_wrapped, get_json_object(json_col, "$.payload")).otherwise(json_col)


def _parse_json_record(
    json_col: Column, schema: str, declared_fields: Sequence[str]
) -> Column:
    undeclared_json = unknown_fields_json(
        from_json(json_col, _JSON_OBJECT_TYPE), declared_fields
    )
    return from_json(json_col, schema, _FAIL_FAST_OPTIONS).withField(
        UNDECLARED, undeclared_json
    )


def _parse_json_envelope(json_col: Column, schema: str) -> Column:
    envelope = from_json(json_col, schema, _FAIL_FAST_OPTIONS)
    row_images = from_json(
        json_col,
        ", ".join(f"{name} {_JSON_OBJECT_TYPE}" for name in _ROW_IMAGE_FIELDS),
        _FAIL_FAST_OPTIONS,
    )
    for name in _ROW_IMAGE_FIELDS:
        undeclared_json = unknown_fields_json(row_images[name], schemas.CHANGE_FIELDS)
        envelope = envelope.withField(f"{name}.{UNDECLARED}", undeclared_json)
    return envelope
