"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverbook.catalogue import all_queries
from coverbook.errors import CoverbookError
from coverbook.functions.similarity import SCORERS
from coverbook.plans.append.steps import (
    CHASSIS_THRESHOLD,
    NAME_THRESHOLD,
    Step,
    build_append_steps,
)
from coverbook.plans.cleanse.job import cleanse_feed
from coverbook.plans.cleanse.rules import RULES_BY_FEED
from coverbook.plans.customers.identity import hashed_ids, ranked_ids
from coverbook.plans.ingest.csv_drop import ingest_csv_folder
from coverbook.plans.ingest.sheet_store import SheetStore
from coverbook.plans.ingest.xlsx_drop import ingest_cells
from coverbook.plans.renewal.history import backfill_history
from coverbook.plans.stage import utc_now
from coverbook.plans.warehouse import build
from coverbook.plans.warehouse.fact import build_fact
from coverbook.plans.warehouse.from_workbooks import build_from_workbooks
from coverbook.session import build_session
from coverbook.sources.files import Folder
from coverbook.sources.inputs import DECLARED_SCHEMAS, read_table
from coverbook.sources.versioned import Area, Table

logger = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]


def ingest_xlsx(spark: SparkSession, options: Options) -> None:
    """Load a folder of Excel files into one typed stage table per sheet."""
    stage = Area(spark, options.stage)
    if options.cells:
        ingest_cells(options.folder, stage)
    else:
        SheetStore(stage).load(options.folder)


def ingest_csv(spark: SparkSession, options: Options) -> None:
    """Load each sub-folder of CSV files into a stage table."""
    schema = StructType.fromDDL(DECLARED_SCHEMAS.get(options.schema, options.schema))
    ingest_csv_folder(
        options.folder, schema, Area(spark, options.stage), Table(spark, options.log)
    )


def cleanse(spark: SparkSession, options: Options) -> None:
    """Cleanse one staged feed into a table and a log of removed rows."""
    source = _read_source(spark, options.source)
    target = Table(spark, options.target)
    log = Table(spark, options.log)
    cleanse_feed(
        options.feed, source, target, log, options.run_time, strict=options.strict
    )


def merge(spark: SparkSession, options: Options) -> None:
    """Take two cleansed feeds to the final table."""
    paths = (options.base, options.pr)
    build.append_and_renew(
        *(_read_source(spark, path) for path in paths),
        build.Warehouse.at(spark, options.warehouse),
        options.run_time,
        options.as_of or options.run_time,
        tasks=[options.only] if options.only else build.TASKS,
        names=[Table(spark, path).name for path in paths],
        steps=_steps(options),
    )


def renewals(spark: SparkSession, options: Options) -> None:
    """Build the final table from a merged book of policies."""
    source = _read_source(spark, options.source)
    target = Table(spark, options.target)
    build_fact(source, target, options.as_of or utc_now(), ids=options.ids)


def warehouse(spark: SparkSession, options: Options) -> None:
    """Take both staged feeds through every stage to the final table."""
    output = build.Warehouse.at(spark, options.warehouse)
    feeds = (_read_source(spark, path) for path in (options.base, options.pr))
    as_of = options.as_of or options.run_time
    build.build_warehouse(*feeds, output, options.run_time, as_of, _steps(options))
    if options.database:
        output.publish(options.database)


def workbooks(spark: SparkSession, options: Options) -> None:
    """Take a folder of Excel files through every stage to the final table."""
    output = build.Warehouse.at(spark, options.warehouse)
    as_of = options.as_of or options.run_time
    build_from_workbooks(
        options.folder, output, options.run_time, as_of, _steps(options)
    )
    if options.database:
        output.publish(options.database)


def history(spark: SparkSession, options: Options) -> None:
    """Backfill every policy's renewal status for each month up to the given time."""
    last_snapshot = (options.as_of or utc_now()).date()
    backfill_history(
        _read_source(spark, options.source), Table(spark, options.target), last_snapshot
    )


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of input tables."""
    result = all_queries()[options.name](spark, options.data)
    if options.target:
        Table(spark, options.target).replace(result)
    else:
        result.show()


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverbook").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options)
    except CoverbookError as error:
        logger.error("%s", error)
        return 1
    return 0


def _read_source(spark: SparkSession, name: str) -> DataFrame:
    """A table by its folder or its name in the catalog, or an ingested sheet as `stage/name`."""
    stage, _, table_name = name.rpartition("/")
    if (
        stage
        and not Folder(spark, stage).has(table_name)
        and Folder(spark, stage).has("sheets")
    ):
        return SheetStore(Area(spark, stage)).read(table_name)
    return read_table(spark, name)


def _steps(options: Options) -> Sequence[Step]:
    thresholds = options.name_threshold, options.chassis_threshold
    return build_append_steps(options.fill, *thresholds, options.measure)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coverbook", description="A policy warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Command, *paths: str, **settings) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        one = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **settings
        )
        one.set_defaults(run=run)
        for path in paths:
            one.add_argument(path)
        return one

    xlsx = command(ingest_xlsx, "folder", "stage")
    xlsx.add_argument(
        "--cells", action="store_true", help="keep one store of cells instead"
    )
    csv = command(ingest_csv, "folder", "stage", "log")
    csv.add_argument(
        "--schema", required=True, help="DDL, or a declared schema such as stage_pr"
    )
    cleansing = command(cleanse, "source", "target", "log")
    cleansing.add_argument("--feed", required=True, choices=RULES_BY_FEED)
    cleansing.add_argument(
        "--strict", action="store_true", help="refuse conflicting columns"
    )
    merging = command(merge, "base", "pr", "warehouse")
    merging.add_argument("--only", choices=build.TASKS, help="run just this task")
    final = command(renewals, "source", "target")
    final.add_argument(
        "--hashed-ids",
        dest="ids",
        action="store_const",
        const=hashed_ids,
        default=ranked_ids,
    )
    whole = command(warehouse, "base", "pr", "warehouse")
    dropped = command(workbooks, "folder", "warehouse")
    backfill = command(history, "source", "target")
    for one in (whole, dropped):
        one.add_argument(
            "--database", help="publish the tables as views in this database"
        )

    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    for one in (cleansing, merging, whole, dropped):
        one.add_argument(
            "--run-time", default=utc_now(), help="repeat it to resume a run", **time
        )
    for one in (merging, final, whole, dropped, backfill):
        one.add_argument("--as-of", help="policies that end later are open", **time)
    for one in (merging, whole, dropped):
        one.add_argument(
            "--no-fill", dest="fill", action="store_false", help="keep short numbers"
        )
        one.add_argument("--name-threshold", type=int, default=NAME_THRESHOLD)
        one.add_argument("--chassis-threshold", type=int, default=CHASSIS_THRESHOLD)
        one.add_argument("--measure", choices=SCORERS, default="subsequence")

    queries = all_queries()
    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in queries.items()
    )
    named = command(
        query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    named.add_argument("name", choices=queries, metavar="name")
    named.add_argument("data")
    named.add_argument(
        "--target", help="write the result to this table instead of showing it"
    )
    return parser
