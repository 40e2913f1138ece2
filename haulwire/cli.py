"""Command-line interface: ``python -m haulwire <command>`` or ``spark-submit haulwire/__main__.py <command>``."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulwire.feed import snapshots
from haulwire.feed.current_state import CurrentStateTable
from haulwire.feed.dispatch import Dispatcher
from haulwire.feed.extracts import ingest_extracts, read_extracts
from haulwire.feed.model import EVENT_TYPES
from haulwire.feed.outbox import FeedLookups, Outbox, publish_extracts
from haulwire.milestones.event_status import CompactedStatus, StatusTable
from haulwire.milestones.orders import OrderLookups
from haulwire.milestones.payloads import DEFAULT_RETAILER
from haulwire.plans.catalog import discover_jobs
from haulwire.registry.requests import REGISTER, SUBSCRIBE, UNSUBSCRIBE
from haulwire.registry.stores import EventTypes, Subscriptions
from haulwire.session import LARGE_STATE_SETTINGS, build_session
from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.sql_scripts import ScriptFolder
from haulwire.sources.storage import Folder, materialize
from haulwire.sources.tables import read_table, stream_table
from haulwire.streaming import monitors
from haulwire.streaming.change_loader import (
    CHANGE_TABLES,
    ChangeLoader,
    stream_landing_lines,
    open_loaded_changes,
)
from haulwire.streaming.extract_publisher import (
    ExtractPublisher,
    FeedTableSource,
    LandingFolderSource,
)
from haulwire.streaming.job import SightingJob
from haulwire.streaming.milestone_updates import MilestoneUpdates
from haulwire.streaming.pending_events import (
    PendingEvents,
    StatusKeeper,
    split_customer_lists,
)
from haulwire.streaming.subscription_registry import (
    SubscriptionRegistry,
    read_streamed_subscriptions,
)

# Maps each monitor name to its class and source change table.
MONITORS = {
    "distinct-milestones": (monitors.DistinctMilestones, "milestone_changes"),
    "order-statuses": (monitors.OrderStatuses, "milestone_changes"),
    "status-counts": (monitors.StatusCounts, "milestone_changes"),
    "order-sessions": (monitors.OrderSessions, "milestone_changes"),
    "stream-health": (monitors.StreamHealth, "milestone_changes"),
    "delivery-latency": (monitors.DeliveryLatency, "event_status_changes"),
}

OPTIONS = {
    "job": {"help": "a name from the list command"},
    "op": {"choices": [SUBSCRIBE, UNSUBSCRIBE, REGISTER]},
    "monitor": {"choices": list(MONITORS)},
    "table": {"choices": list(CHANGE_TABLES)},
    "landing": {"help": "the folder in which the files land"},
    "transport": {
        "help": "the function that sends a page of deliveries, as package.module:function"
    },
    "scripts": {"help": "the folder of stored SQL scripts"},
    "key": {"help": "the script's path within that folder"},
    "--tables": {"required": True, "help": "the folder of input tables"},
    "--state": {
        "required": True,
        "help": "the folder in which the job keeps its tables; reuse it to resume",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; by default the first rows are shown"
    },
    "--landing": {
        "help": "read CSV extracts from this folder instead of the diff_feed table"
    },
    "--subject": {"help": "only this warehouse subject"},
    "--date": {"type": date.fromisoformat, "help": "only the snapshot of this day"},
    "--extract": {
        "action": "append",
        "help": "only the extract with this key; may be repeated",
    },
    "--event-type": {
        "action": "append",
        "choices": list(EVENT_TYPES.values()),
        "help": "may be repeated",
    },
    "--view": {
        "action": "append",
        "help": "a table that the script reads (default: warehouse_snapshots)",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a value for the script's :NAME",
    },
    "--every": {
        "help": 'keep running, with a batch at this interval ("1 minute"); by default stop when caught up'
    },
    "--horizon": {
        "help": 'bound the state by giving up on records that come later than this ("30 days")'
    },
    "--registry": {
        "help": "take subscriptions from the state folder of apply-requests or of stream-registry"
    },
    "--changes": {
        "help": "read the changes of the stream-changes job with this state folder instead of the table"
    },
    "--retailer": {
        "default": DEFAULT_RETAILER,
        "help": "the retailer that tracking payloads name",
    },
    "--by-file-name": {
        "action": "store_true",
        "help": "extracts of one name are versions, in whichever folder",
    },
    "--follow": {
        "help": "read the status changes of the stream-milestones job with this state folder"
    },
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report."""
    _write_or_show(discover_jobs()[args.job](spark, args.tables), args.output)


def run_script(spark: SparkSession, args: Namespace) -> None:
    """Run a stored SQL script against the warehouse tables."""
    tables = {
        name: read_table(spark, args.tables, name)
        for name in args.view or ["warehouse_snapshots"]
    }
    params = dict(assignment.split("=", 1) for assignment in args.set or [])
    _write_or_show(
        ScriptFolder(spark, args.scripts).run(args.key, tables, params), args.output
    )


def extract_diffs(spark: SparkSession, args: Namespace) -> None:
    """Unload the differences between warehouse snapshots as CSV extracts."""
    warehouse = read_table(spark, args.tables, "warehouse_snapshots")
    snapshots.extract_snapshot_diffs(
        warehouse,
        snapshots.list_snapshot_pairs(warehouse, args.subject, args.date),
        args.landing,
    )


def deliver_diffs(spark: SparkSession, args: Namespace) -> None:
    """Run the full batch pipeline, from warehouse snapshots to deliveries."""
    warehouse = read_table(spark, args.tables, "warehouse_snapshots")
    snapshot_pairs = snapshots.list_snapshot_pairs(warehouse, args.subject, args.date)
    snapshots.deliver_snapshot_diffs(
        warehouse, snapshot_pairs, _feed_lookups(spark, args), args.state
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV extracts from the landing directory into a table partitioned by event type."""
    ingest_extracts(spark, args.landing, args.state)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish extracts as signed events and record their deliveries."""
    if args.landing:
        feed = materialize(
            read_extracts(spark, args.landing, within=args.extract or [""])
        )
    else:
        feed = read_table(spark, args.tables, "diff_feed")
    lookups = _feed_lookups(spark, args)
    outbox = Outbox(spark, args.state)
    event_types = args.event_type or list(EVENT_TYPES.values())
    publish_extracts(
        feed, lookups, outbox, event_types=event_types, object_keys=args.extract
    )
    outbox.deliver(lookups.subscriptions)


def landings(spark: SparkSession, args: Namespace) -> None:
    """Show a publisher's ledger of extract landings and their outcomes."""
    _write_or_show(Outbox(spark, args.state).landings(), args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Verify a publisher's stored messages against the currently registered secrets."""
    _write_or_show(
        Outbox(spark, args.state).audit(_feed_lookups(spark, args).subscriptions),
        args.output,
    )


def statuses(spark: SparkSession, args: Namespace) -> None:
    """Show the event status table of stream-milestones, or of stream-pending where that follows no other job."""
    _write_or_show(StatusTable(spark, args.state).read(), args.output)


def merge_current(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed into the table of current shipments, invoices and milestones."""
    CurrentStateTable(spark, args.state).apply(
        read_table(spark, args.tables, "diff_feed")
    )


def compact_status(spark: SparkSession, args: Namespace) -> None:
    """Merge the status change log into the compacted status table."""
    table = CompactedStatus(spark, args.state)
    table.merge(read_table(spark, args.tables, "event_status_changes"))
    table.compact()


def apply_requests(spark: SparkSession, args: Namespace) -> None:
    """Apply the pending registry requests for one operation."""
    load_table = partial(read_table, spark, args.tables)
    requests = load_table("registry_requests")
    if args.op == REGISTER:
        EventTypes(f"{args.state}/event_types", load_table("event_topics")).register(
            requests
        )
        return
    subscriptions = Subscriptions(
        f"{args.state}/subscriptions", load_table("subscriptions")
    )
    if args.op == SUBSCRIBE:
        subscriptions.subscribe(
            requests,
            EventTypes(f"{args.state}/event_types", load_table("event_topics")).read(),
        )
    else:
        subscriptions.unsubscribe(requests)


def send(spark: SparkSession, args: Namespace) -> None:
    """Send a job's new deliveries through a transport and store a receipt for each."""
    deliveries, receipts = (
        BatchTable(spark, f"{args.state}/{name}") for name in ("deliveries", "receipts")
    )
    Dispatcher(pkgutil.resolve_name(args.transport)).send_new(deliveries, receipts)


def stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Load JSON change records as they arrive, quarantining malformed lines."""
    ChangeLoader(spark, args.state, args.table).run(
        stream_landing_lines(spark, args.landing), args.every
    )


def stream_extracts(spark: SparkSession, args: Namespace) -> None:
    """Publish each extract as it arrives."""
    source = (
        LandingFolderSource(spark, args.landing)
        if args.landing
        else FeedTableSource(spark, args.tables)
    )
    load_lookups = partial(_feed_lookups, spark, args)
    job = ExtractPublisher(
        spark,
        args.state,
        source,
        load_lookups,
        deliver=True,
        by_file_name=args.by_file_name,
    )
    job.run(source.arrivals(), args.every)


def stream_milestones(spark: SparkSession, args: Namespace) -> None:
    """Convert milestone changes into Pending and Error status rows."""
    load_lookups = partial(OrderLookups.read, spark, args.tables)
    job = MilestoneUpdates(spark, args.state, load_lookups, retailer=args.retailer)
    job.run(_read_change_stream(spark, args, "milestone_changes"), args.every)


def stream_pending(spark: SparkSession, args: Namespace) -> None:
    """Publish Pending status rows, deliver them and mark them Delivered."""
    load_lookups = partial(_feed_lookups, spark, args)
    job_args = (
        spark,
        args.state,
        lambda: load_lookups().topics,
        lambda: load_lookups().subscriptions,
    )
    if args.follow:
        table = StatusTable(spark, args.follow)
        PendingEvents(*job_args, statuses=table).run(table.changes.stream(), args.every)
    else:
        changes = split_customer_lists(
            _read_change_stream(spark, args, "event_status_changes")
        )
        StatusKeeper(*job_args).run(changes, args.every)


def stream_registry(spark: SparkSession, args: Namespace) -> None:
    """Update the subscription registry from the request stream."""
    load_table = partial(read_table, spark, args.tables)
    job = SubscriptionRegistry(
        spark,
        args.state,
        load_table("subscriptions"),
        partial(load_table, "event_topics"),
    )
    job.run(stream_table(spark, args.tables, "registry_requests"), args.every)


def stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run one of the stream monitors."""
    monitor_cls, table_name = MONITORS[args.monitor]
    if args.horizon and not issubclass(monitor_cls, SightingJob):
        raise ValueError(f"{args.monitor} keeps no state that a horizon could bound")
    options = {"redelivery_horizon": args.horizon} if args.horizon else {}
    monitor_cls(spark, args.state, **options).run(
        _read_change_stream(spark, args, table_name), args.every
    )


COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    run: "job --tables --output",
    run_script: "scripts key --tables --view --set --output",
    extract_diffs: "landing --tables --subject --date",
    deliver_diffs: "--tables --state --registry --subject --date",
    ingest: "landing --state",
    publish: "--tables --state --registry --landing --extract --event-type",
    landings: "--state --output",
    audit: "--tables --state --registry --output",
    statuses: "--state --output",
    merge_current: "--tables --state",
    compact_status: "--tables --state",
    apply_requests: "op --tables --state",
    send: "transport --state",
    stream_changes: "table landing --state --every",
    stream_extracts: "--tables --state --registry --landing --by-file-name --every",
    stream_milestones: "--tables --state --changes --retailer --every",
    stream_pending: "--tables --state --registry --changes --follow --every",
    stream_registry: "--tables --state --every",
    stream_monitor: "monitor --tables --state --changes --every --horizon",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulwire").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.action is run and args.job not in discover_jobs():
        parser.error(f"there is no job named {args.job!r}; the list command shows all")
    else:
        args.action(
            SparkSession.getActiveSession()
            or build_session(settings=LARGE_STATE_SETTINGS),
            args,
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="haulwire",
        description="Freight change events and table operators on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named jobs and reports.")
    for action, options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _feed_lookups(spark: SparkSession, args: Namespace) -> FeedLookups:
    """Load lookups from the input tables, overriding them with the stored registry if ``--registry`` is set."""
    lookups = FeedLookups.read(spark, args.tables)
    if not args.registry:
        return lookups
    registry_dir = Folder(spark, args.registry)
    if registry_dir.exists("checkpoint"):
        return replace(
            lookups, subscriptions=read_streamed_subscriptions(spark, registry_dir.path)
        )
    if not registry_dir.exists():
        raise FileNotFoundError(f"there is no registry in {registry_dir.path}")
    if registry_dir.exists("subscriptions"):
        lookups = replace(
            lookups,
            subscriptions=Subscriptions(
                registry_dir / "subscriptions", lookups.subscriptions
            ).read(),
        )
    if registry_dir.exists("event_types"):
        lookups = replace(
            lookups,
            topics=EventTypes(registry_dir / "event_types", lookups.topics).read(),
        )
    return lookups


def _read_change_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return (
        open_loaded_changes(spark, args.changes).stream()
        if args.changes
        else stream_table(spark, args.tables, table_name)
    )
