"""Command-line interface. Each command is a function whose docstring is its help text."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from haulhouse import domain, settings
from haulhouse.ingest import landing
from haulhouse.ingest.capture import Capture
from haulhouse.ingest.named_landing import NamedLandingArea
from haulhouse.ingest.raw import start_loading
from haulhouse.jobs import find_jobs
from haulhouse.models import predictions
from haulhouse.models.effects import EffectsModel
from haulhouse.plans import medallion
from haulhouse.plans.end_to_end import bootstrap, run_pipeline
from haulhouse.plans.purge import purge_deleted
from haulhouse.sources import inputs, schemas
from haulhouse.sources.feeds import Feed, FileFeed, KafkaFeed
from haulhouse.sources.trips import read_trips, read_trucks
from haulhouse.storage.tables import ConcurrentWriteError, Table
from haulhouse.storage.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse
from haulhouse.streaming import (
    first_seen,
    monitor,
    sessions,
    stalls,
    totals,
    trip_state,
)
from haulhouse.streaming.merging import start_merging

TOPIC_JOBS = {
    "distinct-changes": first_seen.DistinctChanges,
    "long-cycle-alerts": first_seen.LongCycleAlerts,
    "current-trips": trip_state.CurrentTrips,
    "load-dump-pairs": trip_state.LoadDumpPairs,
    "material-totals": totals.MaterialTotals,
    "hourly-dumps": totals.HourlyDumps,
    "stalled-trips": stalls.StalledTrips,
    "work-sessions": sessions.WorkSessions,
    "quality-monitor": monitor.QualityMonitor,
}
MODELS = {
    "cycle-time": (predictions.fit_cycle_time, predictions.predict_cycle_time),
    "long-cycle-risk": (
        predictions.fit_long_cycle_risk,
        predictions.predict_long_cycle_risk,
    ),
    "material": (predictions.fit_material, predictions.predict_material),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulhouse").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (FileNotFoundError, ConcurrentWriteError) as error:
        print(f"haulhouse: {error}", file=sys.stderr)
        return 2


def list_jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in find_jobs().items():
        print(f"{name:32} {inspect.getdoc(job)}")


def run_job(args: Namespace) -> None:
    """Run a built-in job on a data directory."""
    _deliver(find_jobs()[args.job](_spark(), args.data), args.output)


def rebuild(args: Namespace) -> None:
    """Rebuild bronze, silver and gold from the raw table, and print a table health report."""
    warehouse = _build_warehouse(args)
    medallion.rebuild(warehouse, _read_raw_input(args, warehouse), dict(args.add_field))
    _deliver(medallion.build_health_report(warehouse))


def update(args: Namespace) -> None:
    """Merge new raw rows into bronze and silver and rebuild gold. Rerun if interrupted."""
    warehouse = _build_warehouse(args)
    raw = _read_raw_input(args, warehouse, unread_only=True)
    medallion.update(warehouse, raw, through=args.through, added=dict(args.add_field))


def backfill(args: Namespace) -> None:
    """Backfill an ingestion time range that the high-water marks skipped."""
    warehouse = _build_warehouse(args)
    medallion.backfill(
        warehouse,
        _read_raw_input(args, warehouse),
        args.start,
        args.end,
        dict(args.add_field),
    )


def refresh(args: Namespace) -> None:
    """Refresh both gold tables from silver, and report the truck rows that changed."""
    medallion.refresh_gold_material(_build_warehouse(args))
    _deliver(medallion.refresh_gold_truck(_build_warehouse(args)), args.output)


def purge(args: Namespace) -> None:
    """Purge trips deleted at the source from all layers except raw, and report by date."""
    warehouse = _build_warehouse(args)
    _deliver(purge_deleted(warehouse, _read_raw_input(args, warehouse)), args.output)


def check(args: Namespace) -> int:
    """Run data quality checks on bronze and silver; exit with status 1 if any fail."""
    results = medallion.check_layers(_build_warehouse(args))
    _deliver(results)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def capture(args: Namespace) -> None:
    """Unwrap CDC envelopes into flat records, with one output directory per topic."""
    _build_capture(args).start(
        _build_feed(args).envelopes(_spark()), args.to, args.every
    ).awaitTermination()


def land(args: Namespace) -> None:
    """Write topic records to the landing area, partitioned by hour."""
    records = _build_feed(args).records(_spark())
    _build_landing_area(args).start(
        records, args.topic, args.continuous
    ).awaitTermination()


def load(args: Namespace) -> None:
    """Load new landing files into the warehouse's raw table."""
    start_loading(
        _build_landing_area(args), _build_warehouse(args).raw, every=args.every
    ).awaitTermination()


def merge(args: Namespace) -> None:
    """Merge files of raw rows into bronze and silver as they arrive."""
    raw = FileFeed(args.raw).raw_rows(_spark())
    start_merging(
        _build_warehouse(args), raw, args.every, dict(args.add_field)
    ).awaitTermination()


def chain(args: Namespace) -> None:
    """Run the pipeline from the available CDC envelopes to gold, and report the check results."""
    _deliver(run_pipeline(*_build_pipeline_args(args)))


def start_from_export(args: Namespace) -> None:
    """Bootstrap the layers from a source table export, then run the end-to-end pipeline."""
    export = _spark().read.schema(schemas.EXPORTED_TRIP).parquet(args.export)
    _deliver(bootstrap(export, args.taken_at, *_build_pipeline_args(args)))


def follow(args: Namespace) -> None:
    """Run a streaming job that keeps its table up to date from the change topic."""
    job_class, spark = TOPIC_JOBS[args.job], _spark()
    if job_class is not totals.HourlyDumps:
        job = job_class(spark, args.to)
    elif args.data:
        job = job_class(spark, read_trucks(spark, args.data), args.to)
    else:
        raise SystemExit(
            f"{args.job} needs --data, the folder that holds the truck roster"
        )
    records = _build_feed(args).records(spark)
    job.start(records, args.every, cache_batches=bool(args.kafka)).awaitTermination()
    _deliver(job.read())


def train(args: Namespace) -> None:
    """Fit a model on the trips in a data directory and save it."""
    fit, _ = MODELS[args.kind]
    fit(read_trips(_spark(), args.data)).save(_spark(), args.model)


def score(args: Namespace) -> None:
    """Score the trips in a data directory with a saved model."""
    _, predict = MODELS[args.kind]
    model = EffectsModel.load(_spark(), args.model)
    _deliver(predict(model, read_trips(_spark(), args.data)), args.output)


def superseded(args: Namespace) -> None:
    """List a table's data directories that are no longer referenced by its recent versions."""
    for path in Table(_spark(), args.table).superseded_paths(args.keep):
        print(path)


def _spark() -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or settings.create_session_builder().getOrCreate()
    )


def _deliver(result: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        _spark(), args.warehouse, dict(zip(LAYERS, LAYERS)) | dict(args.namespace)
    )


def _read_raw_input(
    args: Namespace, warehouse: Warehouse, unread_only: bool = False
) -> DataFrame:
    if not args.raw:
        return warehouse.recent_raw() if unread_only else warehouse.raw.read()
    return inputs.repartition_for_parsing(
        _spark().read.schema(schemas.RAW_ROW).parquet(args.raw)
    )


def _build_pipeline_args(args: Namespace) -> tuple:
    return (
        _build_feed(args),
        _build_capture(args),
        _build_landing_area(args),
        _build_warehouse(args),
        dict(args.add_field),
    )


def _build_feed(args: Namespace) -> Feed:
    if args.kafka:
        schema_paths = {"key": args.avro_key_schema, "value": args.avro_value_schema}
        avro_schemas = {
            column: path.read_text() for column, path in schema_paths.items() if path
        }
        return KafkaFeed(args.kafka, args.topic, avro_schemas)
    return FileFeed(args.files, args.files_format, args.files_per_batch)


def _build_capture(args: Namespace) -> Capture:
    return Capture(args.tables, args.topic_prefix)


def _build_landing_area(args: Namespace) -> landing.LandingArea:
    landing_class = NamedLandingArea if args.offset_names else landing.LandingArea
    batch_limits = (args.records_per_file, args.flush_seconds, args.files_per_load)
    return landing_class(_spark(), args.landing, args.landing_format, *batch_limits)


def _parse_typed_field(text: str) -> tuple[str, str]:
    name, _, json_type = text.partition("=")
    return name, json_type or "string"


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_layer_namespace(text: str) -> tuple[str, str]:
    layer, separator, namespace = text.partition("=")
    if not separator or layer.upper() not in LAYERS:
        raise ArgumentTypeError(
            f"expected LAYER=NAME with a layer from {', '.join(LAYERS)}"
        )
    return layer.upper(), namespace


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    names = (
        "data",
        "output",
        "warehouse",
        "raw",
        "feed",
        "capture",
        "landing",
        "every",
        "model",
    )
    parsers = {name: ArgumentParser(add_help=False) for name in (*names, "fields")}
    parsers["data"].add_argument("--data", required=True, help="folder of input tables")
    parsers["output"].add_argument(
        "--output", help="new folder for the result; default: print some"
    )
    parsers["raw"].add_argument(
        "--raw", help="Parquet raw rows; default: the warehouse's own"
    )
    parsers["every"].add_argument(
        "--every", help='run until stopped, such as every "5 minutes"'
    )

    parsers["fields"].add_argument(
        "--add-field",
        type=_parse_typed_field,
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="a payload field to keep in bronze and silver: a string, number or boolean",
    )

    add_arg = parsers["warehouse"].add_argument
    add_arg("--warehouse", required=True, help="folder of the stored tables")
    add_arg(
        "--namespace",
        type=_parse_layer_namespace,
        action="append",
        default=[],
        metavar="LAYER=NAME",
    )

    source_group = parsers["feed"].add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", help="folder that input files arrive in")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="brokers to read --topic from"
    )
    add_arg = parsers["feed"].add_argument
    add_arg("--topic", default=domain.TRIP_TOPIC)
    add_arg(
        "--avro-key-schema", type=Path, metavar="FILE", help="default: keys are JSON"
    )
    add_arg(
        "--avro-value-schema",
        type=Path,
        metavar="FILE",
        help="default: values are JSON",
    )
    add_arg("--files-format", default="parquet")
    add_arg("--files-per-batch", type=int)

    add_arg = parsers["capture"].add_argument
    add_arg(
        "--tables", nargs="+", default=[domain.CAPTURED_TABLE], metavar="SCHEMA.TABLE"
    )
    add_arg("--topic-prefix", default=domain.TOPIC_PREFIX)

    add_arg = parsers["landing"].add_argument
    add_arg("--landing", required=True, help="folder of the landing area")
    add_arg("--landing-format", help="default: Avro where available, else Parquet")
    add_arg("--records-per-file", type=int, default=landing.RECORDS_PER_FILE)
    add_arg("--flush-seconds", type=int, default=landing.FLUSH_SECONDS)
    add_arg("--files-per-load", type=int, default=landing.FILES_PER_LOAD)
    add_arg(
        "--offset-names",
        action="store_true",
        help="name files by partition and first offset",
    )

    add_arg = parsers["model"].add_argument
    add_arg("kind", choices=MODELS)
    add_arg("--model", required=True, help="folder of the saved model")
    return parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="haulhouse", description="Mine haulage data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, handler: Callable, *groups: str) -> Callable:
        help_text = inspect.getdoc(handler)
        parents = [parent_parsers[group] for group in groups]
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("list", list_jobs)
    add_arg = add_command("run", run_job, "data", "output")
    add_arg("job", choices=find_jobs(), metavar="JOB")

    add_command("rebuild", rebuild, "warehouse", "raw", "fields")
    add_arg = add_command("update", update, "warehouse", "raw", "fields")
    add_arg("--through", type=str.upper, choices=(BRONZE, SILVER, GOLD), default=GOLD)
    add_arg = add_command("backfill", backfill, "warehouse", "raw", "fields")
    add_arg(
        "--start", type=_parse_utc_time, required=True, help="first load time, in UTC"
    )
    add_arg(
        "--end",
        type=_parse_utc_time,
        required=True,
        help="load time to stop before, in UTC",
    )
    add_command("refresh", refresh, "warehouse", "output")
    add_command("purge", purge, "warehouse", "raw", "output")
    add_command("check", check, "warehouse")

    add_arg = add_command("capture", capture, "feed", "capture", "every")
    add_arg("--to", required=True, help="folder for the records and the checkpoint")
    add_arg = add_command("land", land, "feed", "landing")
    add_arg(
        "--continuous",
        action="store_true",
        help="run until stopped, flushing regularly",
    )
    add_command("load", load, "landing", "warehouse", "every")
    add_arg = add_command("merge", merge, "warehouse", "every", "fields")
    add_arg(
        "--raw", required=True, help="folder that Parquet files of raw rows arrive in"
    )
    pipeline_groups = ("feed", "capture", "landing", "warehouse", "fields")
    add_command("chain", chain, *pipeline_groups)
    add_arg = add_command("bootstrap", start_from_export, *pipeline_groups)
    add_arg("--export", required=True, help="Parquet export of the source table")
    add_arg(
        "--taken-at",
        type=_parse_utc_time,
        required=True,
        help="time of the export, in UTC",
    )
    add_arg = add_command("follow", follow, "feed", "every")
    add_arg("job", choices=TOPIC_JOBS)
    add_arg("--to", required=True, help="folder for the job's tables and checkpoint")
    add_arg("--data", help="folder that holds the truck roster")

    add_command("train", train, "model", "data")
    add_command("score", score, "model", "data", "output")
    add_arg = add_command("superseded", superseded)
    add_arg("table", help="folder of a stored table")
    add_arg("--keep", type=int, default=2, help="how many versions must stay readable")
    return parser
