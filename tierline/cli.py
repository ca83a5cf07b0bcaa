"""The command line: run the layered job from a job file, and inspect and maintain a lake."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tierline.errors import Refusal
from tierline.operators.changes import diff_snapshots
from tierline.plans import maintenance
from tierline.plans.catalog import LayerSchemas
from tierline.plans.config import load_jobs, load_tasks
from tierline.plans.job import run_all
from tierline.plans.lake import LAYERS, Lake
from tierline.plans.tasks import run_tasks
from tierline.session import build_session
from tierline.sources.feeds import INGESTED_AT
from tierline.sources.landing import export_tables
from tierline.sources.table import Snapshot

Report = Iterator[dict]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON lines. Progress is logged to standard error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    lake = Lake(build_session(), options.lake)
    try:
        for line in options.command(lake, options):
            print(json.dumps(line))
    except Refusal as refusal:
        raise SystemExit(f"{type(refusal).__name__}: {refusal}") from refusal
    if options.publish:
        LayerSchemas(lake, options.publish, options.catalog).publish()


def _run(lake: Lake, options: argparse.Namespace) -> Report:
    """Take newly landed files through bronze and silver to gold."""
    jobs, tasks = load_jobs(lake, options.job_file), load_tasks(lake, options.job_file)
    names = set(options.names or [*jobs, *tasks])
    if unknown := names - {*jobs, *tasks}:
        raise SystemExit(f"{options.job_file} does not define {sorted(unknown)}")
    jobs = [job for name, job in jobs.items() if name in names]
    tasks = {
        name: task
        for name, task in tasks.items()
        if name in names and task.layer in options.layers
    }
    run_all(jobs, options.layers)
    run_tasks(tasks)
    for job in jobs:
        yield from (
            _state(table.snapshot())
            for layer in options.layers
            if (table := getattr(job, layer))
        )
    yield from (
        {"task": name, **_state(task.target.snapshot())} for name, task in tasks.items()
    )


def _export(lake: Lake, options: argparse.Namespace) -> Report:
    """Land Parquet or catalog tables as one batch of files each."""
    read, place = (
        (lake.spark.table, "{}.{}")
        if options.from_catalog
        else (lake.spark.read.parquet, "{}/{}.parquet")
    )
    tables = {name: read(place.format(options.source, name)) for name in options.tables}
    for folder in export_tables(
        lake.spark, tables, lake.landing_root, options.batch, options.format
    ).values():
        yield {"landed": folder}


def _tables(lake: Lake, options: argparse.Namespace) -> Report:
    """List the tables of all layers with their properties."""
    for layer in LAYERS:
        for table in lake.tables(layer).values():
            state = table.snapshot()
            layout = {
                "partitioning": state.partitioning,
                "change_feed": state.change_feed,
            }
            yield {**_state(state), **layout, "schema": state.schema.simpleString()}


def _history(lake: Lake, options: argparse.Namespace) -> Report:
    """List a table's commits, newest first."""
    yield from map(
        _state, reversed(lake.table(options.layer, options.table).snapshot().history())
    )


def _show(lake: Lake, options: argparse.Namespace) -> Report:
    """Print some rows of a table, or of its change feed."""
    state = lake.table(options.layer, options.table).snapshot(options.version)
    rows = (
        state.read()
        if options.changes_since is None
        else state.changes(options.changes_since)
    )
    yield from _take_as_dicts(rows, options.rows)


def _diff(lake: Lake, options: argparse.Namespace) -> Report:
    """Print some of the net changes of a keyed table since an earlier version."""
    table = lake.table(options.layer, options.table)
    yield from _take_as_dicts(
        diff_snapshots(
            table.snapshot(options.version).read(), table.read(), options.keys
        ),
        options.rows,
    )


def _sql(lake: Lake, options: argparse.Namespace) -> Report:
    """Print some rows of a Spark SQL query over the tables, which are named like silver_bookings."""
    lake.register_views()
    yield from _take_as_dicts(lake.spark.sql(options.statement), options.rows)


def _drop(lake: Lake, options: argparse.Namespace) -> Report:
    """Drop a table with its progress, so that the next run rebuilds it."""
    table = lake.table(options.layer, options.table)
    table.drop()
    yield {"dropped": table.path}


def _expire(lake: Lake, options: argparse.Namespace) -> Report:
    """Remove the rows that are past their layer's retention period from all tables."""
    retention = maintenance.Retention(*options.days)
    for layer in LAYERS:
        dated_by = {"year", "month"} if layer == "gold" else {options.arrival_column}
        for table in lake.tables(layer).values():
            if dated_by <= set(table.snapshot().schema.names):
                yield _state(
                    retention.apply(layer, table, options.as_of, options.arrival_column)
                )
            else:
                yield {
                    "table": table.path,
                    "skipped": f"needs the columns {sorted(dated_by)}",
                }


def _compact(lake: Lake, options: argparse.Namespace) -> Report:
    """Gather the small files that many commits have left in a table."""
    yield _state(maintenance.compact(lake.table(options.layer, options.table)))


def _unused(lake: Lake, options: argparse.Namespace) -> Report:
    """List the folders that a table's newest versions no longer need."""
    for path in maintenance.unused_paths(
        lake.table(options.layer, options.table), options.keep_versions
    ):
        yield {"unused": path}


def _take_as_dicts(rows: DataFrame, count: int) -> Report:
    return (
        json.loads(row[0]) for row in rows.selectExpr("to_json(struct(*))").take(count)
    )


def _state(state: Snapshot) -> dict:
    moment = (
        state.effective_at
        and datetime.fromtimestamp(state.effective_at, timezone.utc).isoformat()
    )
    return {
        "table": state.table.path,
        "version": state.version,
        "operation": state.operation,
        "effective_at": moment,
    }


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--publish",
        metavar="NAME",
        help="afterwards show all tables in the schemas LAYER_NAME",
    )
    parser.add_argument(
        "--catalog", default="spark_catalog", help="the catalog of those schemas"
    )
    commands = parser.add_subparsers(required=True)

    def command(handler, on_table: bool = False) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(command=handler)
        if on_table:
            sub.add_argument("layer", choices=LAYERS)
            sub.add_argument("table")
        return sub

    run = command(_run)
    run.add_argument("job_file", help="TOML file with one section per table or task")
    run.add_argument("names", nargs="*", help="run only these tables or tasks")
    run.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="run only these stages",
    )

    export = command(_export)
    export.add_argument(
        "source", help="folder that holds TABLE.parquet, or a catalog schema"
    )
    export.add_argument(
        "--from-catalog", action="store_true", help="read the tables SOURCE.TABLE"
    )
    export.add_argument("tables", nargs="+")
    export.add_argument("--batch", type=int, default=0)
    export.add_argument(
        "--format", choices=("json", "csv", "parquet", "orc"), default="json"
    )

    show = command(_show, on_table=True)
    show.add_argument(
        "--version", type=int, help="read this version instead of the latest"
    )
    show.add_argument(
        "--changes-since",
        type=int,
        metavar="VERSION",
        help="read the change feed instead",
    )
    show.add_argument("--rows", type=int, default=20)

    compare = command(_diff, on_table=True)
    compare.add_argument("version", type=int)
    compare.add_argument("keys", nargs="+")
    compare.add_argument("--rows", type=int, default=20)

    sql = command(_sql)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20)

    expire = command(_expire)
    expire.add_argument(
        "--as-of",
        type=_utc_time,
        default=datetime.now(timezone.utc),
        help="ISO time; default now",
    )
    expire.add_argument(
        "--days",
        type=int,
        nargs=3,
        default=(),
        metavar=LAYERS,
        help="default 30 90 365",
    )
    expire.add_argument("--arrival-column", default=INGESTED_AT)

    command(_unused, on_table=True).add_argument("--keep-versions", type=int, default=1)
    command(_tables)
    for handler in (_history, _drop, _compact):
        command(handler, on_table=True)
    return parser
