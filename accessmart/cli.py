"""Load telecom subscription extracts into a warehouse, repair it and run jobs on it."""

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from ast import literal_eval
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from accessmart.jobs import JOBS
from accessmart.loads.facts import LoadOptions
from accessmart.loads.municipalities import update_municipalities
from accessmart.loads.refresh import register_landed_files, refresh_from_folder
from accessmart.loads.repairs import (
    deduplicate_facts,
    reprocess_quarantine,
    upsert_mobile,
    withdraw_since,
)
from accessmart.loads.run import STEPS, run_loads
from accessmart.rules import DEFAULT_WINDOW, YearWindow
from accessmart.session import current_session
from accessmart.sinks.database import Database
from accessmart.sources.landing import landed_register, landed_tables, list_landing
from accessmart.sources.tables import Source, open_tables
from accessmart.warehouse import compaction
from accessmart.warehouse.catalog import DEFAULT_NAMESPACE, FILE_BYTES, Warehouse
from accessmart.warehouse.loader import InsertPolicy
from accessmart.warehouse.schema import FACTS, LOAD_TARGETS, TABLES, quarantine_of

SHOWN_ROWS = 50

# The URL may hold a password, which would be visible to others on a command line.
JDBC_URL_VARIABLE = "ACCESSMART_JDBC_URL"


def _open_warehouse(arguments: Namespace, read_only: bool = False) -> Warehouse:
    warehouse = Warehouse(
        current_session(), arguments.warehouse, arguments.namespace, read_only
    )
    if not warehouse.exists():
        raise SystemExit(
            f"there is no warehouse at {arguments.warehouse}; run `init` first"
        )
    return warehouse


def _build_year_window(arguments: Namespace) -> YearWindow:
    return YearWindow(arguments.first_year, arguments.last_year)


def _build_load_options(arguments: Namespace) -> LoadOptions:
    policy = InsertPolicy(arguments.nulls_distinct, arguments.commits)
    return LoadOptions(
        _build_year_window(arguments),
        arguments.sum_mobile,
        not arguments.no_pruning,
        policy,
    )


def init(arguments: Namespace) -> None:
    """Create a warehouse, or complete an existing one."""
    spark = current_session()
    seeds = open_tables(spark, arguments.seeds) if arguments.seeds else None
    Warehouse(spark, arguments.warehouse, arguments.namespace).create(seeds)


def load(arguments: Namespace) -> None:
    """Load the files of a landing folder, and show the audit trail."""
    warehouse = _open_warehouse(arguments)
    landed = landed_tables(
        register_landed_files(warehouse, arguments.landing, arguments.by_name)
    )
    options = _build_load_options(arguments)
    audit = run_loads(warehouse, landed, arguments.step, options, arguments.unpacked)
    audit.orderBy("id").show(SHOWN_ROWS, truncate=False)


def refresh(arguments: Namespace) -> None:
    """Load the register pages and archives that are new or overwritten since the last load."""
    options = _build_load_options(arguments)
    refresh_from_folder(
        _open_warehouse(arguments), arguments.landing, options, arguments.by_name
    )


def replay(arguments: Namespace) -> None:
    """Load the quarantined rows of a table that have become valid."""
    reprocess_quarantine(_open_warehouse(arguments), TABLES[arguments.table])


def dedupe(arguments: Namespace) -> None:
    """Keep only the first inserted row of each key of a fact table."""
    deduplicate_facts(_open_warehouse(arguments), TABLES[arguments.table])


def restate(arguments: Namespace) -> None:
    """Let the latest figures in a Parquet table of mobile lines replace the stored ones."""
    warehouse = _open_warehouse(arguments)
    lines = warehouse.spark.read.parquet(arguments.lines)
    upsert_mobile(warehouse, lines, arguments.lines, _build_year_window(arguments))


def relabel(arguments: Namespace) -> None:
    """Give stored municipalities the names and states of one edition of the register."""
    warehouse = _open_warehouse(arguments)
    pages = landed_register(list_landing(warehouse.spark, arguments.register))
    update_municipalities(warehouse, pages)


def undo(arguments: Namespace) -> None:
    """Take back the facts that were loaded since a given time."""
    warehouse = _open_warehouse(arguments)
    for table in FACTS:
        withdraw_since(warehouse, table, arguments.since)


def compact(arguments: Namespace) -> None:
    """Merge the small files of the fact tables."""
    warehouse = _open_warehouse(arguments)
    for table in FACTS:
        months = compaction.compact(warehouse, table, arguments.target_bytes)
        print(f"{table.name}: {len(months)} months rewritten")


def superseded(arguments: Namespace) -> None:
    """List the folders that rewrites have made obsolete."""
    warehouse = _open_warehouse(arguments, read_only=True)
    for table in (*LOAD_TARGETS, *map(quarantine_of, LOAD_TARGETS)):
        for folder in warehouse.superseded(table):
            print(folder.path)


def publish(arguments: Namespace) -> None:
    """Send a relational database the rows of all seven tables that it lacks."""
    if JDBC_URL_VARIABLE not in os.environ:
        raise SystemExit(f"put the database's JDBC URL into {JDBC_URL_VARIABLE}")
    warehouse = _open_warehouse(arguments, read_only=True)
    database = Database(
        warehouse.spark, os.environ[JDBC_URL_VARIABLE], writers=arguments.writers
    )
    for table in TABLES.values():
        database.create(table)
        database.insert_if_absent(table, warehouse.read(table))


def jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def run(arguments: Namespace) -> None:
    """Run a report or another named job."""
    job = JOBS[arguments.job]
    parameters = inspect.signature(job).parameters
    if not arguments.tables and (not arguments.warehouse or "folder" in parameters):
        raise SystemExit(f"{arguments.job} needs --tables")
    settings = {}
    for name, text in arguments.settings:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{arguments.job} has no setting {name}")
        settings[name] = _parse_setting_value(parameters[name].default, text)
    source = arguments.tables if "folder" in parameters else _build_source(arguments)
    result = job(current_session(), source, **settings)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(SHOWN_ROWS, truncate=False)


def _parse_setting_value(default: object, text: str) -> object:
    """A job's setting in the type of its default. A year window is written `2021-2026`."""
    if isinstance(default, YearWindow):
        first, _, last = text.partition("-")
        return YearWindow(int(first), int(last or first))
    return literal_eval(text) if isinstance(default, int) else text


def _build_source(arguments: Namespace) -> Source:
    """The warehouse's own tables if one is given, and all others from the folder of tables."""
    if not arguments.warehouse:
        return arguments.tables
    warehouse = _open_warehouse(arguments, read_only=True)

    def read(name: str) -> DataFrame:
        if name in TABLES:
            return warehouse.read(name)
        if not arguments.tables:
            raise SystemExit(f"{arguments.job} reads {name}, so it needs --tables")
        return open_tables(warehouse.spark, arguments.tables)(name)

    return read


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="accessmart", description=__doc__)
    parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="the warehouse's SQL name"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        text = action.__doc__
        added = commands.add_parser(
            action.__name__, help=text, description=text, parents=shared
        )
        added.set_defaults(action=action)
        return added

    stored = ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="root folder of the warehouse")
    years = ArgumentParser(add_help=False)
    years.add_argument("--first-year", type=int, default=DEFAULT_WINDOW.first)
    years.add_argument("--last-year", type=int, default=DEFAULT_WINDOW.last)
    loading = ArgumentParser(add_help=False, parents=[stored, years])
    loading.add_argument(
        "landing", help="folder with movel/, banda_larga/ and municipios/"
    )
    for flag, text in {
        "--sum-mobile": "store the sum of a mobile key's lines instead of the first",
        "--nulls-distinct": "let no broadband key with a null label conflict with another",
        "--no-pruning": "also read members whose name shows only earlier years",
        "--by-name": "load new files in the order of their paths instead of their times",
    }.items():
        loading.add_argument(flag, action="store_true", help=text)
    loading.add_argument(
        "--commits", type=int, default=1, help="store months in this many steps"
    )

    command(init, stored).add_argument(
        "--seeds", help="folder with other base dimensions"
    )
    batch = command(load, loading)
    batch.add_argument("--step", choices=STEPS, default="all")
    batch.add_argument(
        "--unpacked", action="store_true", help="read CSV files, not archives"
    )
    command(refresh, loading)
    command(replay, stored).add_argument(
        "table", choices=[table.name for table in LOAD_TARGETS]
    )
    command(dedupe, stored).add_argument(
        "table", choices=[table.name for table in FACTS]
    )
    command(restate, stored, years).add_argument(
        "lines", help="Parquet table of mobile lines"
    )
    command(relabel, stored).add_argument(
        "register", help="folder with the edition's JSON pages"
    )
    command(undo, stored).add_argument(
        "since", type=datetime.fromisoformat, help="ISO time, UTC"
    )
    command(compact, stored).add_argument(
        "--target-bytes", type=int, default=FILE_BYTES
    )
    command(superseded, stored)
    command(publish, stored).add_argument(
        "--writers", type=int, default=Database.writers
    )
    command(jobs)
    job = command(run)
    job.add_argument("job", choices=JOBS, metavar="job")
    job.add_argument(
        "--tables", help="folder that holds <table>.parquet for each table"
    )
    job.add_argument(
        "--warehouse", help="take facts and dimensions from this warehouse"
    )
    job.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    job.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("accessmart").setLevel(logging.INFO)
    arguments.action(arguments)
