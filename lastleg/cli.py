"""The command line: operate a warehouse, or run a job."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from lastleg.corrections import replay_rejected, withdraw_files
from lastleg.plans import get_all_jobs
from lastleg.session import build_session
from lastleg.sources.compaction import get_table_detail
from lastleg.sources.folders import Location
from lastleg.sources.scratch import write_parquet
from lastleg.sources.tables import Table, VersionUnavailableError
from lastleg.streaming.alerts import SlaAlerts
from lastleg.warehouse import TABLE_NAMES, Warehouse

Options = argparse.Namespace


def run(options: Options) -> DataFrame:
    """Take new files through all layers, and count the rows of each."""
    warehouse = _open_warehouse(options, dict(options.hint))
    warehouse.run(
        Location(warehouse.folder.spark, options.landing),
        options.clock,
        not options.rebuild,
    )
    return warehouse.row_counts()


def watch(options: Options) -> None:
    """Keep loading new files, and record an alert whenever a shipment becomes at risk, overdue or resolved."""
    warehouse = _open_warehouse(options)

    def current_state() -> DataFrame:
        warehouse.catch_up(Location(warehouse.folder.spark, options.landing))
        warehouse.compact_when_due()
        return warehouse.state.read()

    SlaAlerts(warehouse.folder / "gold/sla_alerts").watch(
        current_state, options.every
    ).awaitTermination()


def sql(options: Options) -> DataFrame:
    """Query the tables with Spark SQL, also with VERSION AS OF or TIMESTAMP AS OF, and each <table>_history."""
    return _open_warehouse(options).sql(options.statement)


def check(options: Options) -> DataFrame:
    """Look for lost or doubled loads, repeated shipments and stale totals in the stored tables."""
    return _open_warehouse(options).check()


def withdraw(options: Options) -> DataFrame:
    """Take wrongly loaded files out of every table, and list what that does to each shipment."""
    warehouse = _open_warehouse(options)
    return withdraw_files(
        warehouse, warehouse.bronze.read().filter(options.condition), options.clock
    )


def replay(options: Options) -> DataFrame:
    """Recover the rejected events whose time is only in another form, and list what that does to each shipment."""
    return replay_rejected(_open_warehouse(options), options.clock)


def show(options: Options) -> DataFrame:
    """Read a table as it is, or as it was at a version or a time."""
    table = _get_table(options)
    rows = table.read(table.version_at(options.at) if options.at else options.version)
    return rows.filter(options.where) if options.where else rows


def history(options: Options) -> DataFrame:
    """List a table's commits, newest first."""
    return _get_table(options).history().orderBy("version", ascending=False)


def detail(options: Options) -> DataFrame:
    """Count a table's rows, files and bytes."""
    return get_table_detail(_get_table(options))


def compact(options: Options) -> None:
    """Compact and cluster the bronze, clean and state tables."""
    _open_warehouse(options).compact(options.file_bytes, options.full)


def restore(options: Options) -> None:
    """Roll a table back to a version, as a new version."""
    print(
        f"version {options.version} restored as version {_get_table(options).restore(options.version).number}"
    )


def expire(options: Options) -> None:
    """Make a table's old versions unreadable, and print the folders that may now be deleted."""
    for folder in _get_table(options).expire(options.keep).left:
        print(folder)


def jobs(_: Options) -> None:
    """List the jobs with their parameters."""
    for name, function in sorted(get_all_jobs().items()):
        print(
            f"{name}({', '.join(_get_job_parameters(function))})\n    {inspect.getdoc(function).splitlines()[0]}"
        )


def job(options: Options) -> DataFrame:
    """Run a job over a warehouse, or over a folder of Parquet tables."""
    function = get_all_jobs()[options.name]
    types = _get_job_parameters(function)
    values = {}
    for name, text in options.set:
        if name not in types:
            raise SystemExit(
                f"{options.name} has no parameter {name!r}; it takes: {', '.join(types) or 'none'}"
            )
        values[name] = (
            None if text == "none" else _get_type_converter(types[name])(text)
        )
    return function(build_session(), options.data_dir, **values)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print or save the rows that it returns."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lastleg").setLevel(logging.INFO)
    try:
        rows = options.command(options)
    except VersionUnavailableError as error:
        raise SystemExit(str(error)) from error
    if rows is None:
        return
    if options.save:
        print(
            f"{write_parquet(rows, Location(rows.sparkSession, options.save))} rows written to {options.save}"
        )
    else:
        rows.show(options.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lastleg",
        description="Shipment tracking on Spark. Times are ISO 8601, UTC.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(
                name,
                metavar=name.upper(),
                choices={"table": TABLE_NAMES, "name": get_all_jobs()}.get(name),
            )
        if inspect.signature(command).return_annotation is DataFrame:
            sub.add_argument(
                "--rows", type=int, default=20, help="how many rows to print"
            )
            sub.add_argument(
                "--save",
                metavar="FOLDER",
                help="write all rows as Parquet into a new folder instead",
            )
        return sub

    assignments = {"action": "append", "default": [], "type": _assignment}
    running = add(run, "warehouse", "landing")
    running.add_argument(
        "--clock", type=datetime.fromisoformat, help="the monitor's now"
    )
    running.add_argument(
        "--rebuild",
        action="store_true",
        help="count the weekly carrier table from all history",
    )
    running.add_argument(
        "--hint", **assignments, metavar="FIELD=TYPE", help="the type for a new field"
    )
    add(watch, "warehouse", "landing").add_argument(
        "--every", type=int, default=60, metavar="SECONDS"
    )
    add(sql, "warehouse", "statement")
    add(check, "warehouse")
    withdrawing = add(withdraw, "warehouse")
    withdrawing.add_argument(
        "condition",
        metavar="CONDITION",
        help="SQL; each file with such a bronze row goes whole",
    )
    for correcting in (withdrawing, add(replay, "warehouse")):
        correcting.add_argument(
            "--clock", type=datetime.fromisoformat, help="the monitor's now"
        )
    reading = add(show, "warehouse", "table")
    reading.add_argument(
        "--where", metavar="CONDITION", help="a SQL condition on the rows"
    )
    past = reading.add_mutually_exclusive_group()
    past.add_argument("--version", type=int)
    past.add_argument("--at", type=datetime.fromisoformat, metavar="TIME")
    add(history, "warehouse", "table")
    add(detail, "warehouse", "table")
    compacting = add(compact, "warehouse")
    compacting.add_argument("--file-bytes", type=int, help="the target size of a file")
    compacting.add_argument(
        "--full", action="store_true", help="also rewrite what is already compacted"
    )
    add(restore, "warehouse", "table").add_argument(
        "version", metavar="VERSION", type=int
    )
    add(expire, "warehouse", "table").add_argument(
        "--keep", type=int, required=True, metavar="VERSIONS"
    )
    add(jobs)
    add(job, "name", "data_dir").add_argument(
        "--set",
        **assignments,
        metavar="PARAMETER=VALUE",
        help="clock=none means the current time",
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _open_warehouse(options: Options, hints: dict[str, str] | None = None) -> Warehouse:
    return Warehouse(Location(build_session(), options.warehouse), hints=hints)


def _get_table(options: Options) -> Table:
    return _open_warehouse(options).tables[options.table]


def _get_job_parameters(function: Callable) -> dict[str, type]:
    """A job's parameters after the session and the dataset, with their types."""
    return {
        each.name: each.annotation
        for each in list(inspect.signature(function).parameters.values())[2:]
    }


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    plain = (typing.get_args(annotation) or (annotation,))[0]
    return datetime.fromisoformat if plain is datetime else plain
