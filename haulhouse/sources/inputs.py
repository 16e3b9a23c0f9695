"""Input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulhouse.sources import schemas
from haulhouse.sources.feeds import FileFeed


@dataclass(frozen=True)
class InputTable:
    """An input table's name and declared schema."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def feed(self, data_dir: str) -> FileFeed:
        """Return the table as a streaming source."""
        return FileFeed(self.location(data_dir))


EXPORT = InputTable("haulage_trips", schemas.EXPORTED_TRIP)
CHANGE_LOG = InputTable("trip_change_log", schemas.ENVELOPE)
TOPIC = InputTable("trip_topic_records", schemas.TOPIC_RECORD)
RAW = InputTable("raw_haulage_trips", schemas.RAW_ROW)
TRUCKS = InputTable("truck_roster", schemas.TRUCK_ROSTER)
OPERATORS = InputTable("operator_roster", schemas.OPERATOR_ROSTER)
SITES = InputTable("site_locations", schemas.SITE_LOCATIONS)
OPENINGS = InputTable("stockpile_openings", schemas.STOCKPILE_OPENINGS)


def repartition_for_parsing(raw_df: DataFrame, in_portions: bool = False) -> DataFrame:
    """Repartition raw rows across all cores if the scan has too few partitions.

    Payloads compress so well that a file taking seconds to parse still fits in one input split.
    Reading in load-time chunks (`in_portions`) needs more splits, as each chunk covers only a few.
    """
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    min_partitions = parallelism * 2 if in_portions else parallelism / 2
    if raw_df.rdd.getNumPartitions() >= min_partitions:
        return raw_df
    return raw_df.repartition(parallelism)


def read_raw(
    spark: SparkSession, data_dir: str, in_portions: bool = False
) -> DataFrame:
    """Read the raw table, repartitioning it for payload parsing if needed."""
    return repartition_for_parsing(RAW.read(spark, data_dir), in_portions)


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic records as a stream."""
    return TOPIC.feed(data_dir).records(spark)
