"""Command-line interface: one subcommand per job, plus `query` and `sql` for reading data."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scene_ledger import sql_access
from scene_ledger.errors import InputError, SceneLedgerError
from scene_ledger.functions.geometry import Box
from scene_ledger.jobs import (
    archive,
    dispatch,
    index,
    load,
    log,
    outcomes,
    power,
    publish,
    release,
    relink,
    sketches,
    work_catalog,
)
from scene_ledger.learning import models, run_time, skips, tile_groups
from scene_ledger.plans.claims import Policy
from scene_ledger.plans.routing import REQUEST_ACTIONS, select_requests
from scene_ledger.queries.registry import QUERIES
from scene_ledger.session import get_session
from scene_ledger.sources.folders import open_folder
from scene_ledger.sources.formats import (
    PARQUET,
    READ_OPTIONS,
    read_validated,
    read_feed,
)
from scene_ledger.sources.settings import wanted_scenes
from scene_ledger.sources.store import Store, Version
from scene_ledger.sources.tables import LOG, REPORTS, REQUESTS, SETTINGS, Table
from scene_ledger.streaming.backfill import backfill
from scene_ledger.streaming.registry import STREAM_JOBS
from scene_ledger.streaming.runner import StreamJob

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | Version | None]
Argument = tuple[str, dict]

_COMMANDS: list[tuple[Handler, tuple[Argument, ...]]] = []

# Parsers for `query --set` values, keyed by parameter type.
_VALUE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Box: lambda text: Box(*map(float, text.split(","))),
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.handler(SparkSession.getActiveSession() or get_session(), args)
        if isinstance(result, Version):
            print(f"{result.root} is at version {result.number}")
        elif result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except SceneLedgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scene-ledger")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
        if handler.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="write the whole result to this new folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to print otherwise"
            )
        subparser.set_defaults(handler=handler)
    return parser


def _command(*arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, arguments))
        return handler

    return register


def _arg(flag: str, description: str, **options) -> Argument:
    return flag, {"help": description, **options}


_STORE = _arg("store", "the store's folder")
_DATA = _arg("data", "a store, or a folder of TABLE.parquet inputs")
_REQUESTS = _arg("requests", "a file or folder with workers' calls for a next job")
_REPORTS = _arg("reports", "a file or folder with workers' reports")
_FORMAT = _arg("--format", "of the inputs", choices=READ_OPTIONS, default=PARQUET)
_STREAM_JOB = _arg("job", "the stream job", choices=sorted(STREAM_JOBS))


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.latest().number:
        raise InputError(f"there is no store at {args.store}; run `load` first")
    return store


def _read_input(
    spark: SparkSession, args: argparse.Namespace, path: str, table: Table
) -> DataFrame:
    return read_validated(spark, path, table, args.format)


def _get_stream_job(args: argparse.Namespace) -> StreamJob:
    job = STREAM_JOBS[args.job]
    if len(args.feeds) != len(job.feeds):
        raise InputError(
            f"{job.name} reads {' and '.join(table.name for table in job.feeds)}"
        )
    return job


@_command(
    _STORE,
    _arg("inputs", "a folder of TABLE.FORMAT inputs"),
    _FORMAT,
    _arg(
        "--with-datasets",
        "also load the dataset index and tile grid",
        action="store_true",
    ),
)
def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate input tables and initialize a store from them."""
    store = Store(spark, args.store)
    return load.load_job_store(store, args.inputs, args.with_datasets, args.format)


@_command(_STORE, _arg("file", "a JSON array of tile names and geometries"))
def _load_tiles(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Overwrite the tile grid with the contents of a tile file."""
    return load.load_tile_file(_open_existing_store(spark, args), args.file)


@_command(
    _STORE,
    _arg("--tiles", "tile names, such as 33VVH", nargs="+", required=True),
    _arg(
        "--after",
        "the last day that is left out",
        type=date.fromisoformat,
        required=True,
    ),
)
def _fill(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Add source scenes for the given tiles to the working catalog."""
    return work_catalog.fill_by_tiles(
        _open_existing_store(spark, args), args.tiles, args.after
    )


@_command(
    _STORE,
    _arg("names", "scene names; by default the wanted_scenes setting", nargs="*"),
)
def _seed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add scenes to the working catalog by name, and report unmatched names."""
    store = _open_existing_store(spark, args)
    names = args.names or wanted_scenes(store.latest().read(SETTINGS))
    return work_catalog.seed_by_names(store, names)


@_command(_STORE)
def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sync the working catalog with the full catalog."""
    return work_catalog.sync_with_catalog(_open_existing_store(spark, args))


@_command(
    _STORE, _arg("state", "whether new scenes are handed out", choices=["on", "off"])
)
def _power(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Enable or disable dispatching of new scenes."""
    set_power = power.start_up if args.state == "on" else power.shut_down
    return set_power(_open_existing_store(spark, args))


@_command(_STORE, _REQUESTS, _FORMAT)
def _route(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Validate requests and store them by action, without serving them."""
    requests = _read_input(spark, args, args.requests, REQUESTS)
    return dispatch.store_routed_requests(_open_existing_store(spark, args), requests)


@_command(
    _STORE,
    _REQUESTS,
    _FORMAT,
    _arg("--action", "serve only this action", choices=REQUEST_ACTIONS),
    _arg("--pattern", "serve only process requests for this address pattern"),
    _arg("--old-processor", "serve only moves from this processor", type=int),
    _arg("--new-processor", "serve only moves to this processor", type=int),
    _arg("--retry-limit", "do not retry jobs with this many attempts", type=int),
)
def _serve(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Respond to requests and record the assigned jobs."""
    requests = _read_input(spark, args, args.requests, REQUESTS)
    selected_requests = select_requests(
        requests, args.action, args.pattern, args.old_processor, args.new_processor
    )
    policy = Policy(retry_limit=args.retry_limit)
    return dispatch.serve_requests(
        _open_existing_store(spark, args), selected_requests, policy
    )


@_command(_STORE, _REPORTS, _FORMAT)
def _report(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Apply worker reports to finalize running jobs."""
    reports = _read_input(spark, args, args.reports, REPORTS)
    return outcomes.apply_reports(_open_existing_store(spark, args), reports)


@_command(
    _STORE,
    _arg("--pending", "a file or folder with reports that are yet to be applied"),
    _FORMAT,
    _arg(
        "--minutes", "of silence after which a job is released", type=float, default=60
    ),
)
def _release(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Mark stale jobs as failed so that they can be retried."""
    pending_reports = REPORTS.empty(spark)
    if args.pending:
        pending_reports = _read_input(spark, args, args.pending, REPORTS)
    now = datetime.now(UTC).replace(tzinfo=None)
    timeout = timedelta(minutes=args.minutes)
    return release.release_stale_jobs(
        _open_existing_store(spark, args), pending_reports, now, timeout
    )


@_command(_STORE)
def _relink(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Relink jobs for reindexed scenes to their new catalog ids."""
    return relink.relink_jobs(_open_existing_store(spark, args)).read(
        relink.ORPHANED_JOBS
    )


@_command(
    _STORE,
    _arg("cutoff", "jobs closed before this time go", type=datetime.fromisoformat),
)
def _archive_log(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Archive the log lines of jobs closed before the cutoff."""
    return archive.archive_log(_open_existing_store(spark, args), args.cutoff)


@_command(_STORE, _arg("lines", "a file or folder with log lines"), _FORMAT)
def _append_log(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Append a batch of lines to the log table."""
    return log.append_log(
        _open_existing_store(spark, args), _read_input(spark, args, args.lines, LOG)
    )


@_command(_STORE, _arg("day", "the first day to undo", type=date.fromisoformat))
def _delete_since(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete datasets indexed on or after a date, cascading to dependent rows."""
    version = index.delete_datasets_since(_open_existing_store(spark, args), args.day)
    return version.read(index.REMOVAL_SUMMARY)


@_command(_STORE, _arg("product", "the product's exact name"))
def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete a product and all its datasets."""
    version = index.purge_product(_open_existing_store(spark, args), args.product)
    return version.read(index.REMOVAL_SUMMARY)


@_command(_STORE)
def _refresh_extents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recompute the cached time range of each product."""
    return index.refresh_product_extents(_open_existing_store(spark, args))


@_command(_STORE)
def _refresh_overviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the per-product counts by region and month."""
    return index.refresh_product_overviews(_open_existing_store(spark, args))


@_command(_STORE)
def _enrich(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Store the catalog with its URIs parsed into columns."""
    return index.store_enriched_catalog(_open_existing_store(spark, args))


@_command(
    _STORE, _arg("--since", "the first day to summarize again", type=date.fromisoformat)
)
def _summarize(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Refresh the daily summaries of step durations and activity."""
    store = _open_existing_store(spark, args)
    sketches.refresh_step_sketches(store, args.since)
    sketches.refresh_activity_sketches(store, args.since)
    return store.latest()


@_command(
    _STORE,
    _arg("held_out_from", "the first day not learnt from", type=date.fromisoformat),
)
def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the skip, run-time and tile clustering models, and report error metrics."""
    store = _open_existing_store(spark, args)
    skips.train_skip_model(store, args.held_out_from)
    run_time.train_run_time_model(store, args.held_out_from)
    tile_groups.store_tile_clusters(store)
    return store.latest().read(models.MODEL_ERRORS)


@_command(_DATA, _arg("target", "the folder from which the dashboard reads"))
def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh all dashboard datasets atomically."""
    return publish.publish_dashboard(
        open_folder(spark, args.data), Store(spark, args.target)
    )


@_command(
    _STORE,
    _STREAM_JOB,
    _arg(
        "feeds",
        "for each feed of the job, the folder in which its files arrive",
        nargs="+",
    ),
    _FORMAT,
    _arg(
        "--every", "keep running, with a batch at this interval, such as '10 seconds'"
    ),
    _arg("--max-files", "files per batch and feed", type=int),
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Process new feed files, resuming from the job's last checkpoint."""
    store = _open_existing_store(spark, args)
    job = _get_stream_job(args)
    feeds = zip(args.feeds, job.feeds)
    streams = (
        read_feed(spark, path, table, args.max_files, args.format)
        for path, table in feeds
    )
    job.start(store, *streams, every=args.every).awaitTermination()
    return store.latest()


@_command(
    _STORE,
    _STREAM_JOB,
    _arg("feeds", "for each feed of the job, its archive", nargs="+"),
    _FORMAT,
    _arg(
        "--batches", "how many commits to spread the archives over", type=int, default=3
    ),
)
def _backfill(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Backfill a streaming job's tables from archived feeds before it consumes live data."""
    job = _get_stream_job(args)
    archives = (
        _read_input(spark, args, path, table)
        for path, table in zip(args.feeds, job.feeds)
    )
    return backfill(
        _open_existing_store(spark, args), job, *archives, batches=args.batches
    )


@_command()
def _queries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


@_command(
    _DATA,
    _arg("name", "see the command `queries`", choices=QUERIES, metavar="name"),
    _arg(
        "--set",
        "a parameter of the query",
        metavar="NAME=VALUE",
        action="append",
        default=[],
    ),
)
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, or dry-run a job."""
    query = QUERIES[args.name]
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    query_kwargs = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise InputError(
                f"{args.name} has no parameter {name!r}, only {list(parameters)}"
            )
        param_type = parameters[name].annotation
        try:
            query_kwargs[name] = _VALUE_PARSERS.get(param_type, param_type)(text)
        except (TypeError, ValueError) as error:
            raise InputError(f"cannot read {text!r} as {name}: {error}") from error
    return query(spark, args.data, **query_kwargs)


@_command(
    _DATA,
    _arg("statement", "Spark SQL"),
    _arg("--version", "an older version", type=int),
)
def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL against the tables, views and functions of a data directory."""
    if args.version is None:
        sql_access.register(open_folder(spark, args.data))
    else:
        sql_access.register(Store(spark, args.data).version(args.version))
    return spark.sql(args.statement)
