"""Medallion table definitions, with one namespace per layer."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from haulhouse.functions.times import DAY, MICROS_PER_SECOND
from haulhouse.storage.scratch import new_work_location
from haulhouse.storage.tables import Table, build_trip_block_expression

RAW, BRONZE, SILVER, GOLD = LAYERS = ("RAW", "BRONZE", "SILVER", "GOLD")

_BY_INGEST_DAY = f"unix_seconds(ingested_at) div {DAY}"
_BY_TRIP_WEEK = "coalesce(pmod(unix_date(trip_date) div 7, 1024), -1)"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under `root/<namespace>/<table>` and published as `<namespace>.<table>`.

    `namespaces` maps each layer to its namespace; unmapped layers use `default_namespace`.
    If `published` is false, the Spark catalog is not modified. A `trial` warehouse never replaces
    catalog entries owned by a non-trial warehouse.
    """

    spark: SparkSession
    root: str
    namespaces: Mapping[str, str | None] = field(
        default_factory=lambda: dict(zip(LAYERS, LAYERS))
    )
    default_namespace: str = "default"
    published: bool = True
    trial: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, published: bool = True) -> "Warehouse":
        """Create an empty trial warehouse under the work root."""
        return cls(
            spark,
            new_work_location(spark, "warehouse"),
            published=published,
            trial=True,
        )

    def namespace(self, layer: str) -> str:
        """Return the layer's trimmed namespace, or the default if it is unset or blank."""
        return (self.namespaces.get(layer) or "").strip() or self.default_namespace

    def table(self, layer: str, name: str, block_by: str | None = None) -> Table:
        """Return the named table in the given layer."""
        namespace = self.namespace(layer)
        location = f"{self.root.rstrip('/')}/{namespace}/{name}"
        catalog_namespace = namespace if self.published else None
        return Table(self.spark, location, block_by, catalog_namespace, self.trial)

    @cached_property
    def raw(self) -> Table:
        """JSON payloads as loaded from the landing files."""
        return self.table(RAW, "raw_haulage_trips", _BY_INGEST_DAY)

    def recent_raw(self) -> DataFrame:
        """Read raw rows ingested on or after the day of bronze's high-water mark.

        Earlier partitions are pruned without listing their files.
        """
        raw_snapshot = self.raw.snapshot()
        high_water_mark = self.bronze.snapshot().latest_load
        if high_water_mark is None:
            return raw_snapshot.read()
        first_day = high_water_mark // MICROS_PER_SECOND // DAY
        return raw_snapshot.read(
            [day for day in raw_snapshot.folders if int(day) >= first_day]
        )

    @cached_property
    def quarantine(self) -> Table:
        """Raw rows rejected from bronze."""
        return self.table(BRONZE, "raw_rejects")

    @cached_property
    def bronze(self) -> Table:
        """The typed change log."""
        return self.table(
            BRONZE, "bronze_haulage_trips", build_trip_block_expression(self.spark)
        )

    @cached_property
    def silver(self) -> Table:
        """The status history of every trip."""
        return self.table(
            SILVER, "silver_haulage_trips", build_trip_block_expression(self.spark)
        )

    @cached_property
    def gold_truck(self) -> Table:
        """Truck performance per day, operator, shift and material."""
        return self.table(GOLD, "gold_truck_performance", _BY_TRIP_WEEK)

    @cached_property
    def gold_material(self) -> Table:
        """Material flow per day and route."""
        return self.table(GOLD, "gold_material_performance")

    @cached_property
    def check_results(self) -> Table:
        """The latest data quality check results for bronze and silver."""
        return self.table(GOLD, "check_results")
