"""Running production totals that count each trip once.

Each job stores one record per trip and incrementally aggregates those records. When a record is
superseded, its contribution is retracted from the totals and the new record's contribution is added.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from haulhouse import domain
from haulhouse.functions.times import HOUR, period_start, utc_date
from haulhouse.functions.trips import is_live
from haulhouse.operators.following import sync_totals
from haulhouse.operators.merge import get_latest_per_key, upsert_trips
from haulhouse.operators.ordered import Grouping
from haulhouse.sources.inputs import read_topic_stream
from haulhouse.sources.schemas import TOPIC_ORDER
from haulhouse.sources.trips import completed, read_trucks, standardise, with_timestamps
from haulhouse.streaming.runner import TopicJob


class MaterialTotals(TopicJob):
    """Maintains daily and cumulative counts of completed trips.

    A trip's first IDLE record marks its completion. Any material that is not exactly ORE counts as
    waste.
    """

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return completed(records_df.filter(is_live())).select(
            "trip_id",
            *TOPIC_ORDER,
            utc_date("arrived_at").alias("arrival_date"),
            col("material_type").eqNullSafe(domain.ORE).cast("int").alias("ore_trips"),
        )

    def update(self, batch_df: DataFrame) -> None:
        completions = self.trip_table("completions")
        upsert_trips(
            completions, batch_df, recency=[-col(name) for name in TOPIC_ORDER]
        )
        sync_totals(
            completions, self.table("daily"), ["arrival_date"], "trips", ["ore_trips"]
        )

    def read(self) -> DataFrame:
        # The stored totals have one row per day, so an unpartitioned window is cheap.
        date_window = Window.orderBy("arrival_date")
        total_trips = F.sum("trips").over(date_window)
        total_ore_trips = F.sum("ore_trips").over(date_window)
        daily_df = self.table("daily").read()
        return daily_df.select(
            "arrival_date",
            "trips",
            total_trips.alias("total_trips"),
            total_ore_trips.alias("total_ore_trips"),
            (total_trips - total_ore_trips).alias("total_waste_trips"),
        )


class HourlyDumps(TopicJob):
    """Aggregates loads and nominal tonnes by dump location and hour.

    Only each trip's latest dump record is counted. A delivery stores the tonnage looked up in
    `trucks` on arrival, so a correction retracts exactly what was added even if the roster has
    since changed.
    """

    def __init__(
        self, spark: SparkSession, trucks: DataFrame, location: str | None = None
    ):
        super().__init__(spark, location)
        self.trucks = trucks

    def prepare(self, records_df: DataFrame) -> DataFrame:
        has_dumped = col("current_status").isin(domain.DUMPING, domain.IDLE)
        dumps_df = records_df.filter(is_live() & has_dumped).dropna(
            subset="dump_timestamp"
        )
        return standardise(with_timestamps(dumps_df)).select(
            "trip_id",
            *TOPIC_ORDER,
            "truck_id",
            period_start("dump_timestamp", HOUR).alias("dump_hour"),
            "dump_location",
            col("material_type").eqNullSafe(domain.ORE).cast("int").alias("ore_loads"),
        )

    def update(self, batch_df: DataFrame) -> None:
        latest_df = get_latest_per_key(batch_df, ["trip_id"], TOPIC_ORDER)
        joined_df = Grouping.measure(batch_df, "truck_id").left_join(
            latest_df, self.trucks
        )
        with_tonnage_df = joined_df.select(
            *batch_df.columns, zeroifnull("rated_tonnes").alias("nominal_tonnes")
        )
        deliveries = self.trip_table("deliveries")
        upsert_trips(deliveries, with_tonnage_df, TOPIC_ORDER)
        sync_totals(
            deliveries,
            self.table("hourly"),
            keys=["dump_hour", "dump_location"],
            count="loads",
            sums=["ore_loads", "nominal_tonnes"],
        )

    def read(self) -> DataFrame:
        return self.table("hourly").read()


def stream_material_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return running totals of ore and waste trips."""
    return MaterialTotals(spark).catch_up(read_topic_stream(spark, data_dir))


def stream_hourly_dump_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return hourly delivery totals per dump location."""
    job = HourlyDumps(spark, read_trucks(spark, data_dir))
    return job.catch_up(read_topic_stream(spark, data_dir))
