"""Command-line interface with one subcommand per job, plus warehouse management commands."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelson.functions.dates import get_configured_day
from keelson.jobs import JOBS
from keelson.plans.layers.from_stored import DERIVED_LAYERS, build_layer
from keelson.plans.layers.star import FACT
from keelson.plans.layers.views import (
    NEW_USERS,
    build_kpi_layer,
    create_temporary_views,
)
from keelson.session import build_session
from keelson.sources.inputs import catalog_source
from keelson.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps a job parameter's type annotation to its argparse keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    int: {"type": int},
    Iterable[int]: {"type": int, "nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    str | None: {},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keelson").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each job's help and options come from its docstring and signature."""
    parser = argparse.ArgumentParser(
        "keelson", description="A game-telemetry warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not for spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_job_options(_add_command(subparsers, name, job), job)

    sql = _add_command(subparsers, "sql", run_sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--as-of",
        help="reporting day (default: today)",
        **_ARGPARSE_KWARGS_BY_TYPE[date],
    )
    _add_result_options(sql)
    superseded = _add_command(subparsers, "superseded", list_superseded)
    build = _add_command(subparsers, "build", run_build)
    build.add_argument("layer", choices=DERIVED_LAYERS)
    publish = _add_command(subparsers, "publish", run_publish)
    publish.add_argument(
        "--as-of",
        help="day (default: that of reading)",
        **_ARGPARSE_KWARGS_BY_TYPE[date],
    )
    publish.add_argument("--fact-table", default=FACT, help="default: %(default)s")
    publish.add_argument(
        "--new-user-table", default=NEW_USERS, help="default: %(default)s"
    )
    for subparser in (sql, superseded, build, publish):
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
    for subparser in (build, publish):
        subparser.add_argument(
            "--name", help="prefix of its databases (default: the folder's)"
        )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job with the given options, then save or print its result."""
    _, *parameter_names = inspect.signature(options.job).parameters
    job_kwargs = {name: getattr(options, name) for name in parameter_names}
    if options.database:
        job_kwargs["source"] = catalog_source(spark, options.database)
    if options.layer:
        root, layer = posixpath.split(options.layer.rstrip("/"))
        job_kwargs["source"] = Warehouse(spark, root or ".").layer(layer)
    if job_kwargs.get("output"):
        warehouse = Warehouse(spark, options.output, options.name, options.run_id)
        job_kwargs["output"] = warehouse
        log.info("Writing to %s as run %s", warehouse.root.path, warehouse.run_id)
    _save_or_show(options.job(spark, **job_kwargs), options)


def run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the star schema and KPI views of a refreshed warehouse."""
    create_temporary_views(
        Warehouse(spark, options.warehouse), get_configured_day(options.as_of)
    )
    _save_or_show(spark.sql(options.statement), options)


def run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one warehouse layer from its stored upstream layer."""
    build_layer(Warehouse(spark, options.warehouse, options.name), options.layer)


def run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the KPI views over a stored star schema, without reading or writing any data."""
    warehouse = Warehouse(spark, options.warehouse, options.name)
    build_kpi_layer(
        warehouse,
        get_configured_day(options.as_of),
        options.fact_table,
        options.new_user_table,
    )


def list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List directories no longer referenced by any table, safe to delete when no job is writing."""
    warehouse = Warehouse(spark, options.warehouse)
    for layer in warehouse.root.names():
        for table in warehouse.tables(layer).values():
            for folder in table.superseded():
                print(folder)


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(handler)
    subparser = subparsers.add_parser(
        name, help=docstring.partition("\n")[0], description=docstring
    )
    subparser.set_defaults(command=handler)
    return subparser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(command=run_job, job=job)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of the input tables")
    source_group.add_argument(
        "--database", help="catalog database of the input tables, for batch jobs"
    )
    source_group.add_argument(
        "--layer", help="folder of a stored layer, such as <warehouse>/raw"
    )
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "output":
            subparser.add_argument(
                "--output", help="warehouse folder (default: a scratch one)"
            )
            subparser.add_argument(
                "--name", help="prefix of its databases (default: the folder's)"
            )
            subparser.add_argument(
                "--run-id", help="id of the run; give it again to resume the run"
            )
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    _add_result_options(subparser)


def _add_result_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    subparser.add_argument(
        "--format", default="parquet", help="of the saved result: %(default)s"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print instead: %(default)s"
    )


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.show, truncate=False)
