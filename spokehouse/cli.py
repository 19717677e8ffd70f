"""CLI entry point. Run with `python -m spokehouse`, or `spark-submit` the package's `__main__.py`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from spokehouse.datasets import DATASETS
from spokehouse.errors import DataCheckError, KeyCheckError
from spokehouse.incremental.archive import archive_orders, count_archive
from spokehouse.incremental.update import apply_feeds
from spokehouse.plans.analysis import read_analysis, write_analysis_tables
from spokehouse.plans.guarded import validate_and_publish_load
from spokehouse.plans.load_log import read_log
from spokehouse.plans.quarantine import load_with_quarantine
from spokehouse.plans.raw import land_datasets, land_auxiliary_tables, read_csv_datasets
from spokehouse.plans.refresh import STAGES, run_refresh
from spokehouse.plans.store import describe_failures
from spokehouse.registry import Job, all_jobs
from spokehouse.session import start_session
from spokehouse.sources.exports import read_datasets, read_feeds
from spokehouse.sources.keyed_table import Bucketing
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Dedicated exit code so that a scheduler can recognize a non-retryable failure.
DATA_CHECK_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    try:
        args.command(args)
    except DataCheckError as error:
        log.error("%s", error)
        return DATA_CHECK_FAILED
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job_func in all_jobs().items():
        print(f"{name:31} {inspect.getdoc(job_func).splitlines()[0]}")


def _refresh(args: argparse.Namespace) -> None:
    """Load CSV files into all ten tables. Key violations abort the load before publishing."""
    warehouse = _open_warehouse(args)
    options = args.load_id, args.stop_after, args.strict, args.read
    result = run_refresh(args.folder, warehouse, *options)
    result.report().show(truncate=False)
    if result.failure:
        raise result.failure
    if args.stop_after in (None, "analysis"):
        _show_analyses(warehouse, args)


def _offer(args: argparse.Namespace) -> None:
    """Load CSV files into staging, and replace the live tables only if all key checks pass."""
    warehouse = _open_warehouse(args)
    checks = validate_and_publish_load(
        args.read(warehouse.spark, args.folder), warehouse
    )
    if failures := describe_failures(checks):
        raise KeyCheckError(failures)
    write_analysis_tables(warehouse)
    _show_analyses(warehouse, args)


def _salvage(args: argparse.Namespace) -> None:
    """Load CSV files, quarantine rows with key violations, and publish the valid rows."""
    warehouse = _open_warehouse(args)
    land_datasets(args.folder, warehouse, args.read)
    outcomes = load_with_quarantine(
        {d: warehouse.read(d.raw_table) for d in DATASETS}, warehouse
    )
    outcomes.orderBy("dataset", "outcome").show(truncate=False)
    _show_analyses(warehouse, args)


def _update(args: argparse.Namespace) -> None:
    """Apply change feeds to the existing store, publish and analysis tables."""
    warehouse = _open_warehouse(args)
    if not (feeds := read_feeds(warehouse.spark, args.data)):
        raise SystemExit(f"{args.data} holds no feed")
    apply_feeds(feeds, warehouse, args.bucketing)
    _show_analyses(warehouse, args)


def _land(args: argparse.Namespace) -> None:
    """Land the holidays and change feeds for reporting, without applying the changes."""
    if not (tables := land_auxiliary_tables(args.data, _open_warehouse(args))):
        raise SystemExit(f"{args.data} holds neither holidays nor a feed")
    log.info("Landed %s", ", ".join(tables))


def _archive(args: argparse.Namespace) -> None:
    """Move old and undated orders into archive tables, and refresh the analysis tables."""
    warehouse = _open_warehouse(args)
    archive_orders(warehouse, args.before)
    write_analysis_tables(warehouse)
    count_archive(warehouse).orderBy("table_name", "order_month").show(
        args.show, truncate=False
    )


def _show_log(args: argparse.Namespace) -> None:
    """Show the status of the most recent refresh attempts."""
    read_log(_open_warehouse(args)).orderBy("attempt", ascending=False).show(
        args.show, False
    )


def _run_job(args: argparse.Namespace) -> None:
    """Run a single job on Parquet exports or on previously loaded warehouse tables."""
    job_func = all_jobs()[args.job]
    job_params = inspect.signature(job_func).parameters
    job_kwargs = {
        name: _parse_job_parameter(job_func, name, text) for name, text in args.set
    }
    has_warehouse = bool(args.schema or args.location)
    if not args.data and "source" not in job_params:
        raise SystemExit(f"{args.job} needs a folder of exports")
    if not args.data and not has_warehouse:
        raise SystemExit(
            f"{args.job} needs a folder of exports, or the --schema of a load"
        )
    if args.data and has_warehouse and "warehouse" not in job_params:
        raise SystemExit(f"{args.job} keeps no tables; use --output to save its result")

    spark = start_session(f"spokehouse {args.job}", dict(args.conf))
    warehouse = _open_warehouse(args) if has_warehouse else None
    if "warehouse" in job_params:
        job_kwargs["warehouse"] = warehouse
    result = job_func(spark, args.data or warehouse, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parse_job_parameter(job_func: Job, name: str, text: str) -> object:
    """Parse an optional job parameter, inferring its type from its default value."""
    parameter = inspect.signature(job_func).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty or name == "warehouse":
        raise SystemExit(f"{job_func.__name__} has no parameter {name}")
    converters = {
        bool: {"true": True, "false": False}.__getitem__,
        date: date.fromisoformat,
        Bucketing: Bucketing.parse,
    }
    param_type = str if parameter.default is None else type(parameter.default)
    try:
        return converters.get(param_type, param_type)(text)
    except (KeyError, ValueError):
        raise SystemExit(
            f"{name} must be a {param_type.__name__}, not {text!r}"
        ) from None


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = start_session("spokehouse", dict(args.conf))
    return Warehouse.open(spark, args.schema, args.catalog, args.location, args.format)


def _show_analyses(warehouse: Warehouse, args: argparse.Namespace) -> None:
    for table in STAGES["analysis"]:
        read_analysis(warehouse, table).show(args.show, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parser() -> argparse.ArgumentParser:
    assignment_opts = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--schema", help="schema of the saved tables; created if absent"
    )
    common_parser.add_argument("--catalog", help="catalog that holds the schema")
    common_parser.add_argument(
        "--location", help="folder of the tables; by default the catalog decides"
    )
    common_parser.add_argument(
        "--format", default="parquet", help="table format (default: parquet)"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    common_parser.add_argument("--conf", **assignment_opts, help="a Spark setting")
    load_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    load_parser.add_argument("folder", help="folder that holds the three CSV datasets")
    parquet_opts = {
        "dest": "read",
        "const": read_datasets,
        "default": read_csv_datasets,
    }
    load_parser.add_argument(
        "--parquet", action="store_const", **parquet_opts, help="read Parquet exports"
    )

    parser = argparse.ArgumentParser(prog="spokehouse")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command("refresh", _refresh, load_parser)
    refresh.add_argument(
        "--load-id", help="name of the delivery; a rerun skips finished stages"
    )
    refresh.add_argument("--stop-after", choices=STAGES, help="last stage to run")
    refresh.add_argument(
        "--strict", action="store_true", help="stop on a bad number or flag"
    )
    add_command("offer", _offer, load_parser)
    add_command("salvage", _salvage, load_parser)
    update = add_command("update", _update, common_parser)
    update.add_argument("data", help="folder that holds one or more feeds as Parquet")
    update.add_argument(
        "--bucketing", type=Bucketing.parse, help="keys per run x buckets: 5000x64"
    )
    land = add_command("land", _land, common_parser)
    land.add_argument("data", help="folder that holds the holidays or feeds as Parquet")
    archive = add_command("archive", _archive, common_parser)
    archive.add_argument(
        "before", type=date.fromisoformat, help="first order date that stays"
    )
    add_command("log", _show_log, common_parser)

    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job, common_parser)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="one that `jobs` lists"
    )
    run.add_argument("data", nargs="?", help="folder that holds <table>.parquet")
    run.add_argument(
        "--set", **assignment_opts, help="an optional parameter of the job"
    )
    run.add_argument(
        "--output", help="new folder to which the result is written as Parquet"
    )
    return parser
