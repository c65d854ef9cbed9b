"""The command line, with one command per kind of job that a scheduler would start."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tallyhouse.models.catalog import TAGS
from tallyhouse.models.dataset import Dataset
from tallyhouse.models.valuation import INVERSE, RATE_MODES
from tallyhouse.named_queries import get_named_queries
from tallyhouse.plans.nightly import rebuild_tagged, run_nightly
from tallyhouse.plans.publish import attach, publish
from tallyhouse.quality.suite import CheckReport, run_suite
from tallyhouse.session import create_session
from tallyhouse.settings import USDT
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.queries import STREAM_JOBS

# Exit status when the work is done but a data check has failed. An error gives 1, wrong usage 2.
EXIT_CHECKS_FAILED = 3

_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(options) or 0
    except FileNotFoundError as missing:
        print(f"tallyhouse: {missing}", file=sys.stderr)
        return 1


def _nightly(options: argparse.Namespace) -> int:
    """Build every table, update the snapshot and run the checks. Start it again to resume."""
    data = _create_dataset(options)
    report = run_nightly(data, resume=not options.full_refresh)
    _show(report.tables)
    return _get_check_exit_code(report.checks, data.warehouse)


def _build(options: argparse.Namespace) -> None:
    """Rebuild the models with a tag or name, and those they are made from."""
    _show(rebuild_tagged(_create_dataset(options), options.select))


def _check(options: argparse.Namespace) -> int:
    """Run the data checks and store the rows that fail them."""
    data = _create_dataset(options)
    return _get_check_exit_code(run_suite(data, data.warehouse), data.warehouse)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good."""
    STREAM_JOBS[options.job](_create_dataset(options)).start(
        options.every, options.files_per_batch
    ).awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """Run a named job or report, and show or store its rows."""
    query = get_named_queries()[options.query]
    given = _get_provided_options(options, "warehouse", "run_time", "cutoff")
    accepted = inspect.signature(query).parameters.keys()
    if unknown := given.keys() - accepted:
        options.usage_error(
            f"{options.query} does not take {', '.join(sorted(unknown))}"
        )
    if "run_time" in accepted:
        given.setdefault("run_time", datetime.now(UTC))
    rows = query(create_session(), options.inputs, **given)
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows)


def _list(_: argparse.Namespace) -> None:
    """List the named jobs and reports."""
    for name, query in get_named_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _publish(options: argparse.Namespace) -> None:
    """Give the tables lasting names, such as marts.fct_transactions, which are kept in the warehouse."""
    data = Dataset.for_job(
        create_session(), options.inputs or options.warehouse, options.warehouse
    )
    print(*publish(data), sep="\n")


def _attach(options: argparse.Namespace) -> None:
    """Point views in the cluster's metastore at the published tables as they are now, for BI tools."""
    spark = create_session()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        options.usage_error(
            "this session's catalog would end with it; without a metastore, use the sql command"
        )
    print(*attach(spark, options.warehouse, options.schema_prefix), sep="\n")


def _sql(options: argparse.Namespace) -> None:
    """Run a statement over the published tables."""
    spark = create_session()
    attach(spark, options.warehouse)
    _show(spark.sql(options.statement))


def _superseded(options: argparse.Namespace) -> None:
    """List the folders that no current table uses. Nothing is removed."""
    print(
        *Warehouse(create_session(), options.warehouse).superseded_folders(), sep="\n"
    )


def _create_dataset(options: argparse.Namespace) -> Dataset:
    parameters = _get_provided_options(options, "run_time", "usdt", "rate_mode")
    return Dataset.for_job(
        create_session(), options.inputs, options.warehouse, **parameters
    )


def _get_provided_options(
    options: argparse.Namespace, *names: str
) -> dict[str, object]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _get_check_exit_code(report: CheckReport, warehouse: Warehouse) -> int:
    report.store_failing_rows(warehouse)
    _show(report.results)
    return 0 if report.passed else EXIT_CHECKS_FAILED


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="The analytics warehouse of a crypto exchange."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[argparse.Namespace], int | None],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action, usage_error=added.error)
        return added

    nightly = command(_nightly)
    _add_job_arguments(nightly, needs_run_time=True)
    nightly.add_argument(
        "--full-refresh",
        action="store_true",
        help="also rebuild tables that this run has finished",
    )

    build = command(_build)
    _add_job_arguments(build)
    build.add_argument(
        "--select",
        required=True,
        choices=TAGS,
        metavar="TAG",
        help="a tag, a layer or a model's name",
    )

    _add_job_arguments(command(_check))

    stream = command(_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    _add_job_arguments(stream)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep polling, for example every '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="split a backlog into batches of this many files",
    )

    run = command(_run)
    run.add_argument(
        "query",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the list command",
    )
    run.add_argument(
        "inputs", help="the landing folder; for a report, a built warehouse will do"
    )
    run.add_argument(
        "--warehouse", help="where a job keeps its tables (default: scratch space)"
    )
    run.add_argument(
        "--run-time",
        type=_time,
        help="the time of the run, for jobs that need one (default: now)",
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="the date up to which a model learns"
    )
    run.add_argument(
        "--output",
        help="a new folder for the rows as Parquet (default: show the first ones)",
    )

    command(_list)

    publishing = command(_publish)
    publishing.add_argument("warehouse")
    publishing.add_argument(
        "--inputs", help="the landing folder, if the warehouse has no raw tables yet"
    )

    attaching = command(_attach)
    attaching.add_argument("warehouse")
    attaching.add_argument(
        "--schema-prefix", default="", help="text to put before each schema's name"
    )

    sql = command(_sql)
    sql.add_argument("warehouse")
    sql.add_argument("statement")

    command(_superseded).add_argument("warehouse")
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, needs_run_time: bool = False
) -> None:
    parser.add_argument("inputs", help="the landing folder")
    parser.add_argument("warehouse", help="the warehouse's folder")
    parser.add_argument(
        "--run-time",
        type=_time,
        required=needs_run_time,
        default=datetime.now(UTC),
        help="the ISO time that identifies the run; UTC unless it has an offset",
    )
    valuation = parser.add_argument_group(
        "valuation", f"Default: as the warehouse has it, else {USDT} and {INVERSE}."
    )
    valuation.add_argument(
        "--usdt", help="the currency that stands in for the US dollar"
    )
    valuation.add_argument(
        "--rate-mode",
        choices=RATE_MODES,
        help="multiply amounts by 1/close, or by close",
    )
