"""Write the CDC topic to landing files partitioned by hour."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    expr,
    format_string,
    lit,
    lpad,
    nullif,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_json,
    try_make_timestamp,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from haulhouse import domain
from haulhouse.functions.times import (
    HOUR,
    period_number,
    period_start,
    utc_date,
    utc_hour,
)
from haulhouse.functions.trips import is_tombstone
from haulhouse.ingest import small_files
from haulhouse.operators.ordered import Grouping, Scanner, sum_before
from haulhouse.sources import inputs, schemas
from haulhouse.storage.files import Folder
from haulhouse.storage.scratch import new_work_location
from haulhouse.streaming import runner

# Small files suit low-volume topics; bulk loads and high-volume topics need large files.
RECORDS_PER_FILE = 100
BULK_RECORDS_PER_FILE = 1_000_000
FLUSH_SECONDS = 300
FILES_PER_LOAD = 10_000

LANDED_RECORD = f"{schemas.TOPIC_RECORD}, {schemas.UNDECLARED} string, topic string"

_CLOCK_LEVELS = ("year", "month", "day", "hour")
_LEVELS = ("topic", *_CLOCK_LEVELS, "topic_partition")
_NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"
_LANDED = f"{LANDED_RECORD}, year int, month int, day int, hour int"


def _clock_levels(timestamp_col: str) -> list[Column]:
    date = utc_date(timestamp_col)
    date_parts = [date_format(date, pattern) for pattern in ("yyyy", "MM", "dd")]
    return [*date_parts, lpad(utc_hour(timestamp_col).cast("string"), 2, "0")]


def _hive_partition_path() -> Column:
    """Build a record's Hive-style key=value path, as used by Spark's partition discovery."""
    topic = replace(url_encode(nullif("topic", lit(""))), lit("+"), lit("%20"))
    values = [
        topic,
        *_clock_levels("arrived_at"),
        col("topic_partition").cast("string"),
    ]
    segments = [
        concat(lit(f"{level}="), coalesce(value, lit(_NULL_LABEL)))
        for level, value in zip(_LEVELS, values)
    ]
    return concat_ws("/", *segments)


def hourly_folder(topic: Column, timestamp_col: str) -> Column:
    """Build the path topic/yyyy/MM/dd/HH from a timestamp column, in UTC."""
    return concat_ws("/", topic, *_clock_levels(timestamp_col))


def file_name(
    topic: Column, timestamp_col: str, first_offset: Column | str, extension: str
) -> Column:
    """Build the path of a file named after its `topic_partition` and first offset."""
    pattern = f"%s/%d-%020d.{extension}"
    return format_string(
        pattern, hourly_folder(topic, timestamp_col), "topic_partition", first_offset
    )


@dataclass(frozen=True)
class LandingArea:
    """Landing files in `location/files`, partitioned by topic, arrival hour and topic partition.

    `file_format` defaults to Avro if Spark's Avro package is available, and to Parquet otherwise.
    Streaming reads process at most `files_per_load` files per micro-batch.

    Small Parquet files are committed through the manifest at `location/listing`, and other files
    through Spark's file sink log. A failed write may leave uncommitted files behind, so always use
    `read` or `stream`.
    """

    spark: SparkSession
    location: str
    file_format: str | None = None
    records_per_file: int = RECORDS_PER_FILE
    flush_seconds: int = FLUSH_SECONDS
    files_per_load: int = FILES_PER_LOAD

    @property
    def files(self) -> str:
        """The root directory of the landing files."""
        return f"{self.location}/files"

    @cached_property
    def format(self) -> str:
        """The file format used for reads and writes."""
        if self.file_format:
            return self.file_format
        try:
            self.spark.read.format("avro").schema(_LANDED).load([])
        except AnalysisException:
            return "parquet"
        return "avro"

    def start(
        self,
        records_df: DataFrame,
        topic: str = domain.TRIP_TOPIC,
        continuous: bool = False,
    ) -> StreamingQuery:
        """Write each record exactly once, using `topic` if the input has no topic column.

        Undeclared columns are serialized into one JSON column, so all files share a schema.
        """
        declared_cols = [*schemas.TOPIC_FIELDS, schemas.UNDECLARED, "topic"]
        extra_cols = [
            records_df[f"`{name}`"]
            for name in records_df.columns
            if name not in declared_cols
        ]
        extra_json = (
            to_json(struct(*extra_cols)) if extra_cols else lit(None).cast("string")
        )
        defaults = {"topic": lit(topic), schemas.UNDECLARED: extra_json}
        missing_cols = {
            name: value
            for name, value in defaults.items()
            if name not in records_df.columns
        }
        writer = self._writer(
            records_df.withColumns(missing_cols).to(StructType.fromDDL(LANDED_RECORD))
        )
        trigger_interval = f"{self.flush_seconds} seconds" if continuous else None
        return runner.start(writer, f"{self.location}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        """Read the committed records, including their `landing_hour` and `file_name`."""
        if self._is_listed():
            return self._load_listed(self._listing.read())
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Return the same rows as `read`, as a streaming DataFrame."""
        if self._is_listed():
            return self._load_listed(self._listing.stream())
        return self._load(
            self.spark.readStream.option("maxFilesPerTrigger", self.files_per_load)
        )

    @property
    def _listing(self) -> small_files.FileManifest:
        return small_files.FileManifest(
            self.spark, f"{self.location}/listing", self.files_per_load
        )

    def _is_listed(self) -> bool:
        return Folder(self.spark, self.location).holds("listing")

    def _lay_out(self) -> None:
        """Create a manifest for a new area of small Parquet files. The layout is then permanent."""
        root = Folder(self.spark, self.files)
        root.create()
        is_small_parquet = (
            self.format == "parquet"
            and 0 < self.records_per_file <= small_files.MAX_RECORDS
        )
        if (
            is_small_parquet
            and not root.names()
            and small_files.is_supported_location(root)
        ):
            Folder(self.spark, self._listing.location).create()

    def _load_listed(self, manifest_df: DataFrame) -> DataFrame:
        files_df = manifest_df.withColumn(
            "landing_hour", self._hour_of(col("file_name"))
        )
        return small_files.read_files(
            files_df, Folder(self.spark, self.files), LANDED_RECORD
        )

    def _hour_of(self, path: Column) -> Column:
        partition_values = [
            regexp_extract(path, rf"/{level}=([-+]?\d+)/", 1) for level in _CLOCK_LEVELS
        ]
        time_parts = [value.try_cast("int") for value in partition_values]
        return try_make_timestamp(*time_parts, lit(0), lit(0), lit("UTC"))

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        self._lay_out()
        if self._is_listed():
            return runner.for_each_batch(records_df, self._land_listed)
        # Send each output partition to one task to avoid undersized files. Adaptive execution
        # splits only the partitions that are skewed by a traffic spike or by many duplicates.
        return (
            records_df.withColumns(
                dict(zip(_CLOCK_LEVELS, _clock_levels("arrived_at")))
            )
            .hint("rebalance", *_LEVELS)
            .writeStream.format(self.format)
            .partitionBy(*_LEVELS)
            .options(path=self.files, maxRecordsPerFile=self.records_per_file)
        )

    def _land_listed(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = ("hour", "topic_partition", "topic")
        sorted_df = (
            batch_df.withColumn("hour", period_number("arrived_at", HOUR))
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols)
            .select(*batch_df.columns, _hive_partition_path().alias("path"))
        )
        root = Folder(self.spark, self.files)
        written_files = small_files.write_in_folders(
            sorted_df, root, self.records_per_file
        )
        self._listing.add(batch_id, written_files)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records_df = reader.format(self.format).schema(_LANDED).load(self.files)
        landing_hour = expr("make_timestamp(year, month, day, hour, 0, 0, 'UTC')")
        path = substring_index("_metadata.file_path", "/", -len(_LEVELS) - 1)
        return self._with_lineage(records_df, path, landing_hour)

    @staticmethod
    def _with_lineage(df: DataFrame, path: Column, landing_hour: Column) -> DataFrame:
        split_start = col("_metadata.file_block_start")
        return df.withColumns(
            {
                "landing_hour": landing_hour,
                "file_name": path,
                "split_start": split_start,
            }
        )


def summarize_folders(landed_df: DataFrame) -> DataFrame:
    """Return record and tombstone counts and offset ranges by hourly folder and topic partition."""
    summary_df = landed_df.groupBy("topic", "landing_hour", "topic_partition").agg(
        count("*").alias("records"),
        count_if(is_tombstone()).alias("tombstones"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )
    folder = hourly_folder(col("topic"), "landing_hour")
    return summary_df.select(folder.alias("folder"), "*").drop("topic", "landing_hour")


def build_file_manifest(
    records_df: DataFrame,
    topic: str = domain.TRIP_TOPIC,
    records_per_file: int = RECORDS_PER_FILE,
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """List the files a sink would write when rotating by record count or flush interval.

    Each file is named after its topic partition and first offset. Duplicates are counted once.
    """
    group_keys = ("topic_partition", "period_start")
    flush_period = period_start("arrived_at", flush_seconds).alias("period_start")
    offsets_df = records_df.select("topic_partition", flush_period, "record_offset")

    def split_into_files(df: DataFrame, scan: Scanner) -> DataFrame:
        indexed_df = scan(df.distinct(), ["record_offset"], place=sum_before(lit(1)))
        file_no = expr(f"place div {records_per_file:d} AS file_no")
        return indexed_df.groupBy(*group_keys, file_no).agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            count("*").alias("records"),
        )

    files_df = Grouping.measure(offsets_df, *group_keys).apply(
        offsets_df, split_into_files
    )
    path = file_name(lit(topic), "period_start", "first_offset", "avro")
    closed_by = when(col("records") == records_per_file, "size").otherwise("time")
    return files_df.select(
        path.alias("file_name"),
        *group_keys,
        "first_offset",
        "last_offset",
        "records",
        closed_by.alias("closed_by"),
    )


def land_available(
    records_df: DataFrame, area_cls: type[LandingArea] = LandingArea, **options
) -> LandingArea:
    """Write a stream's currently available records to a new landing area and return the area."""
    area = area_cls(
        records_df.sparkSession,
        new_work_location(records_df.sparkSession, "landing"),
        **options,
    )
    area.start(records_df).awaitTermination()
    return area


def land_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CDC topic and summarize the hourly folders that were written."""
    return summarize_folders(
        land_available(inputs.read_topic_stream(spark, data_dir)).read()
    )


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's expected files under the rotation rules, to validate a landing area."""
    return build_file_manifest(inputs.TOPIC.read(spark, data_dir))
