"""Command-line interface with one subcommand per job, reading input tables into a store."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import Period
from tallyhouse.jobs import box_office, reports, sales_tables, snapshots
from tallyhouse.jobs.inputs import Inputs
from tallyhouse.jobs.run_all import count_output_rows, run_all
from tallyhouse.jobs.views import run_sql
from tallyhouse.operators.reservations.rules import fill_missing_tokens
from tallyhouse.operators.sales.model import (
    normalize_employees,
    normalize_regions,
    normalize_sales,
)
from tallyhouse.operators.snapshots.packs import get_latest_pack_ids
from tallyhouse.plans import get_named_queries
from tallyhouse.plans.dates import RANKING_PERIOD
from tallyhouse.session import build_session
from tallyhouse.sources.compaction import compact, list_unreferenced_folders
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import validate_table_schemas, read_table, stream_table
from tallyhouse.streaming import admission, traffic
from tallyhouse.streaming import sales as sales_streams
from tallyhouse.streaming.landing import LandingZone
from tallyhouse.streaming.snapshots import start_snapshot_diff

_ARGUMENTS = {
    "input": {"help": "folder that holds the input tables"},
    "output": {"help": "folder of the store that the job keeps"},
    "query": {
        "choices": sorted(get_named_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "a Spark SQL query"},
    "table": {"help": "name of a stored table"},
    "pool": {"type": int, "help": "id of the pool"},
    "landing": {"help": "folder into which whole deliveries are moved"},
    "channels": {
        "nargs": "+",
        "help": "one landing folder per independent source of requests",
    },
    "tables": {"nargs": "*", "help": "names of stored tables (default: all)"},
    "data": {"nargs": "?", "help": "folder that holds the input tables"},
    "--store": {
        "help": "folder of a store, whose tables take the place of the inputs they hold"
    },
    "--issue-tokens": {
        "action": "store_true",
        "help": "give a token to each reserve without one",
    },
    "--as-of": {"type": date.fromisoformat, "help": "reporting date (default: today)"},
    "--period": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("START", "END"),
        "default": (RANKING_PERIOD.start, RANKING_PERIOD.end),
        "help": "period for best sellers, END excluded (default: February 2024)",
    },
    "--packs": {
        "type": int,
        "nargs": 2,
        "metavar": ("OLD", "NEW"),
        "help": "packs to compare (default: the last two)",
    },
    "--diff": {
        "action": "store_true",
        "help": "also replace the table of changed cells",
    },
    "--delivery": {
        "required": True,
        "help": "name of the delivery; each name is loaded once",
    },
    "--by-delivery": {"action": "store_true", "help": "commit after every batch_no"},
    "--gap": {
        "type": int,
        "default": 600,
        "help": "seconds of silence that end a session",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: run once)"
    },
    "--to": {
        "help": "new folder for the whole result, as Parquet (default: print the first rows)"
    },
}


class CommandContext:
    """Holds the Spark session and parsed arguments for a CLI command."""

    def __init__(self, spark: SparkSession, arguments: Namespace):
        self.spark = spark
        self.arguments = arguments

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.arguments.output)

    @property
    def as_of(self) -> date:
        return self.arguments.as_of or date.today()

    @property
    def period(self) -> Period:
        return Period(*self.arguments.period)

    def table(self, name: str) -> DataFrame:
        """Read an input table after validating its files against the declared schema."""
        validate_table_schemas(self.spark, self.arguments.input, [name])
        return read_table(self.spark, self.arguments.input, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.arguments.input, name)

    @property
    def current(self) -> Inputs:
        return Inputs(self.spark, self.arguments.input, self.store)

    def history(self) -> DataFrame:
        return self.current.read("fact_history")

    def sales(self, period: Period | None = None) -> DataFrame:
        return self.current.sales(period) if period else self.current.read("sprzedaz")

    def report_sales(self) -> DataFrame:
        return self.sales(Period.months_before(self.as_of))

    def employees(self) -> DataFrame:
        return self.current.read("pracownicy")

    def regions(self) -> DataFrame:
        return self.current.read("regiony")

    def with_tokens(self, requests: DataFrame) -> DataFrame:
        return (
            fill_missing_tokens(requests) if self.arguments.issue_tokens else requests
        )

    def box_office(self) -> Store:
        """Return the store, seeding counters, tickets and audit log from the input on first use."""
        if not self.store.has(box_office.POOLS):
            initial_state = map(
                self.table, ("res_config", "res_reservation", "res_attempt")
            )
            box_office.initialize_reservations(self.store, *initial_state)
        return self.store

    def emit(self, result: DataFrame) -> None:
        if self.arguments.to:
            result.write.parquet(self.arguments.to)
        else:
            result.show(truncate=False)


Handler = Callable[[CommandContext], None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


@_register_command("run-all", "input", "output", "--as-of", "--period")
def _run_all(ctx: CommandContext) -> None:
    """Run the comparison, reservation and both report jobs, resuming any interrupted run."""
    run_all(ctx.store, ctx.arguments.input, ctx.arguments.as_of, ctx.period)
    count_output_rows(ctx.store).show()


@_register_command("load-pack", "input", "output", "--delivery")
def _load_pack(ctx: CommandContext) -> None:
    """Load the raw fact feed as the next pack of the stored history."""
    ctx.store.seed({snapshots.HISTORY: ctx.history()})
    pack_id = snapshots.load_pack(
        ctx.store, ctx.table("fact_feed"), ctx.arguments.delivery
    )
    print(f"Delivery {ctx.arguments.delivery} is pack {pack_id}")


@_register_command("compare", "input", "output", "--packs", "--diff")
def _compare(ctx: CommandContext) -> None:
    """Compare two packs and overwrite the stored result."""
    history = ctx.history()
    old_pack, new_pack = ctx.arguments.packs or get_latest_pack_ids(history)
    snapshots.publish_comparison(
        ctx.store, history, old_pack, new_pack, ctx.arguments.diff
    )


@_register_command("track-history", "input", "output")
def _track_history(ctx: CommandContext) -> None:
    """Update the change log, the current-state table and the version table."""
    history = ctx.history()
    snapshots.extend_change_log(ctx.store, history)
    snapshots.merge_packs(ctx.store, history)
    snapshots.rebuild_versions(ctx.store, history)


@_register_command("decide", "input", "output", "--by-delivery", "--issue-tokens")
def _process_requests(ctx: CommandContext) -> None:
    """Process pending reserve and cancel requests."""
    job = (
        box_office.decide_deliveries
        if ctx.arguments.by_delivery
        else box_office.decide_requests
    )
    job(ctx.box_office(), ctx.with_tokens(ctx.table("res_request")))


@_register_command("issue-tickets", "input", "output", "--to")
def _issue_tickets(ctx: CommandContext) -> None:
    """Process reserve requests and output the token issued for each new ticket."""
    issued = box_office.issue_tickets(ctx.box_office(), ctx.table("res_request"))
    ctx.emit(issued.select("request_seq", "pool_id", "pesel", "status", "idr"))


@_register_command("reset-pool", "input", "output", "pool")
def _reset_pool(ctx: CommandContext) -> None:
    """Reset a pool's counter to zero and delete its tickets and audit log rows."""
    box_office.reset_pool(ctx.box_office(), ctx.arguments.pool)


@_register_command("repair-counters", "input", "output", "--to")
def _repair_counters(ctx: CommandContext) -> None:
    """Set each pool's counter to its ticket count and report the discrepancies."""
    ctx.emit(box_office.repair_counters(ctx.box_office()))


@_register_command("load-sales", "input", "output")
def _load_sales(ctx: CommandContext) -> None:
    """Rebuild the stored regions, employees and sales from an export."""
    source_tables = map(ctx.table, ("regiony", "pracownicy_feed", "sprzedaz"))
    sales_tables.load_sales_tables(ctx.store, *source_tables)


@_register_command("upsert-staff", "input", "output", "--to")
def _upsert_staff(ctx: CommandContext) -> None:
    """Upsert the employee feed into the stored employees and report each employee's outcome."""
    ctx.store.seed({sales_tables.EMPLOYEES: ctx.employees()})
    ctx.emit(
        sales_tables.upsert_staff(
            ctx.store, ctx.table("pracownicy_feed"), ctx.regions()
        )
    )


@_register_command("merge-sales", "input", "output")
def _merge_sales(ctx: CommandContext) -> None:
    """Merge the sales change feed into the stored sales."""
    ctx.store.seed({sales_tables.SALES: ctx.sales()})
    sales_tables.merge_sales_changes(
        ctx.store, ctx.table("sprzedaz_feed"), ctx.employees()
    )


@_register_command("monthly-report", "input", "output", "--as-of")
def _monthly_report(ctx: CommandContext) -> None:
    """Build and store the twelve-month sales report per employee."""
    sales = normalize_sales(ctx.report_sales())
    employees = normalize_employees(ctx.employees())
    reports.store_monthly_report(ctx.store, sales, employees, ctx.as_of)


@_register_command("refresh-report", "input", "output", "--as-of")
def _refresh_report(ctx: CommandContext) -> None:
    """Incrementally refresh the stored monthly report with merged changes and new months."""
    sales = normalize_sales(ctx.report_sales())
    employees = normalize_employees(ctx.employees())
    reports.refresh_monthly_report(ctx.store, sales, employees, ctx.as_of)


@_register_command("top-sellers", "input", "output", "--period")
def _top_sellers(ctx: CommandContext) -> None:
    """Store each region's top seller for a period."""
    dimensions = normalize_employees(ctx.employees()), normalize_regions(ctx.regions())
    reports.store_top_sellers(
        ctx.store, normalize_sales(ctx.sales(ctx.period)), *dimensions, ctx.period
    )


@_register_command("stream-packs", "landing", "output", "--every")
def _stream_packs(ctx: CommandContext) -> None:
    """Publish the diff for each pack that arrives in the landing zone."""
    packs = LandingZone(ctx.spark, ctx.arguments.landing, "fact_history").stream()
    start_snapshot_diff(ctx.store, packs, every=ctx.arguments.every).awaitTermination()


@_register_command(
    "stream-admission", "input", "output", "channels", "--every", "--issue-tokens"
)
def _stream_admission(ctx: CommandContext) -> None:
    """Process requests from one landing zone, or from several concurrently."""
    store = ctx.box_office()
    channels = ctx.arguments.channels
    trigger_interval = ctx.arguments.every
    landing_zones = (
        LandingZone(ctx.spark, folder, "res_request") for folder in channels
    )
    streams = [ctx.with_tokens(zone.stream()) for zone in landing_zones]
    if len(streams) == 1:
        query = admission.start_admission(store, streams[0], trigger_interval)
    else:
        query = admission.start_concurrent_admission(store, streams, trigger_interval)
    query.awaitTermination()


@_register_command("stream-request-rates", "input", "output", "--every")
def _stream_request_rates(ctx: CommandContext) -> None:
    """Maintain hourly request counts per pool from the request stream."""
    requests = ctx.stream("res_request")
    traffic.start_request_rates(
        ctx.store, requests, ctx.arguments.every
    ).awaitTermination()


@_register_command("stream-retry-sessions", "input", "output", "--gap", "--every")
def _stream_retry_sessions(ctx: CommandContext) -> None:
    """Sessionize the request stream per person."""
    traffic.start_retry_sessions(
        ctx.store, ctx.stream("res_request"), ctx.arguments.gap, ctx.arguments.every
    ).awaitTermination()


@_register_command("stream-monthly-sales", "input", "output", "--every")
def _stream_monthly_sales(ctx: CommandContext) -> None:
    """Maintain monthly aggregates per employee from the sales stream."""
    sales = normalize_sales(ctx.stream("sprzedaz"))
    employees = normalize_employees(ctx.employees())
    query = sales_streams.start_monthly_sales(
        ctx.store, sales, employees, ctx.arguments.every
    )
    query.awaitTermination()


@_register_command("stream-top-sellers", "input", "output", "--period", "--every")
def _stream_top_sellers(ctx: CommandContext) -> None:
    """Maintain each region's top seller for a period from the sales stream."""
    dimensions = normalize_employees(ctx.employees()), normalize_regions(ctx.regions())
    sales_streams.start_top_sellers(
        ctx.store,
        normalize_sales(ctx.stream("sprzedaz")),
        *dimensions,
        ctx.period,
        ctx.arguments.every,
    ).awaitTermination()


@_register_command("stream-sales-changes", "input", "output", "--every")
def _stream_sales_changes(ctx: CommandContext) -> None:
    """Merge sales changes into the stored sales as they arrive."""
    ctx.store.seed({sales_tables.SALES: ctx.sales()})
    sales_streams.start_sales_merge(
        ctx.store, ctx.stream("sprzedaz_feed"), ctx.employees(), ctx.arguments.every
    ).awaitTermination()


@_register_command("query", "query", "input", "--to")
def _query(ctx: CommandContext) -> None:
    """Run a named query."""
    ctx.emit(get_named_queries()[ctx.arguments.query](ctx.spark, ctx.arguments.input))


@_register_command("sql", "statement", "data", "--store", "--as-of", "--period", "--to")
def _sql(ctx: CommandContext) -> None:
    """Run SQL over inputs, stored tables, monthly_sales_report and top_seller_per_region."""
    source_paths = {"store_root": ctx.arguments.store, "data_dir": ctx.arguments.data}
    statement = ctx.arguments.statement
    ctx.emit(
        run_sql(
            ctx.spark, statement, **source_paths, as_of=ctx.as_of, period=ctx.period
        )
    )


@_register_command("compact", "output", "tables")
def _compact(ctx: CommandContext) -> None:
    """Compact stored tables and print the folders that are no longer referenced."""
    requested_tables = [ctx.store.table(name) for name in ctx.arguments.tables]
    for table in requested_tables or ctx.store.tables():
        if ctx.store.has(table):
            compact(ctx.store, table)
    for path in list_unreferenced_folders(ctx.store):
        print(path)


@_register_command("export", "output", "table", "--to")
def _export(ctx: CommandContext) -> None:
    """Print a stored table, or export it to a plain Parquet folder."""
    ctx.emit(ctx.store.read(Table(ctx.arguments.table)))


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    arguments.handler(CommandContext(build_session(), arguments))
