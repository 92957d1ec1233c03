"""Load, audit and analyse the advertising data of many clients."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from adloom.audits.destination import client_rows, fact_coverage, table_row_counts
from adloom.audits.exports import export_lag
from adloom.catalog import discover_queries
from adloom.functions.dates import GRAINS
from adloom.operators.incremental import LoadPolicy
from adloom.plans.api_objects import sync_open_objects
from adloom.plans.api_reports import repair_gaps, sync_levels, sync_report_fields
from adloom.plans.backfill import backfill
from adloom.plans.breakdowns import sync_breakdowns
from adloom.plans.export import Destinations, loaded_tables
from adloom.plans.extract import ExtractSpec, extract
from adloom.plans.facts import FactLoad
from adloom.plans.nightly import SyncOptions, sync
from adloom.runtime import path_exists
from adloom.schemas import AD_LOOKUP_FIELDS, REPORT_SCHEMA
from adloom.sinks.facts import FACT_TABLE, FactTable
from adloom.sinks.jdbc import Database
from adloom.sinks.warehouse import Warehouse
from adloom.sources.api import AdsApi
from adloom.sources.fetch import Fetcher, make_paginated_fetcher
from adloom.sources.lookups import fetch_accessible_accounts, make_replay_lookup_fetcher
from adloom.sources.requests import ReportSpec
from adloom.sources.tables import read_table, read_tenants, table_path
from adloom.streaming.alerts import BudgetAlerts
from adloom.streaming.events import HourlyDelivery, LiveAttribution
from adloom.streaming.objects import CurrentSnapshots, NewLeads
from adloom.streaming.reports import CampaignTotals, FactUpserts
from adloom.vocabulary import LEVELS, PRESETS

_BACKFILL_DAYS = 30

_STREAMS = {
    "facts": lambda args: FactUpserts(FactTable(_warehouse(args)), _tenants(args)),
    "campaign-totals": lambda args: CampaignTotals(_warehouse(args)),
    "budget-alerts": lambda args: BudgetAlerts.of_campaigns(
        _warehouse(args), read_table(_get_spark_session(), args.data_dir, "campaigns")
    ),
    "ads": lambda args: CurrentSnapshots(_warehouse(args)),
    "leads": lambda args: NewLeads(_warehouse(args), _tenants(args)),
    "hourly-delivery": lambda args: HourlyDelivery(_warehouse(args)),
    "attribution": lambda args: LiveAttribution(_warehouse(args)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    return args.run(args) or 0


def token_from_environment(account_id: str) -> str:
    """An account's API token: ``ADLOOM_TOKEN_<account>`` if that is set, else ``ADLOOM_TOKEN``."""
    return os.environ.get(f"ADLOOM_TOKEN_{account_id}") or os.environ["ADLOOM_TOKEN"]


def _accounts(args: Namespace) -> None:
    """Ask the API which of the clients' accounts are accessible, and write them as a new table."""
    tenants = read_table(_get_spark_session(), args.data_dir, "tenants")
    output = args.output or table_path(args.data_dir, "ad_accounts")
    fetch_accessible_accounts(tenants, _build_fetcher(args)).write.parquet(output)


def _extract(args: Namespace) -> int:
    """Fetch listings and the report days due from the API into the data folder."""
    policy = _build_load_policy(args)
    runs = FactLoad(FactTable(_warehouse(args)), policy).plan(_tenants(args))
    fields = [*REPORT_SCHEMA.names, *args.field]
    reports = [
        ReportSpec(fields, level) for level in dict.fromkeys(["ad", *args.level])
    ]
    reports += [ReportSpec(preset=preset) for preset in args.preset]
    spec = ExtractSpec(
        reports=reports, lookups={"ads": AD_LOOKUP_FIELDS} if args.look_up_ads else {}
    )
    totals = extract(
        runs, _build_fetcher(args), policy, args.data_dir, args.load_seq, spec
    )
    _report(args, "requests", totals, "client_id", "edge")
    return 0 if totals.filter("complete_requests < requests").isEmpty() else 1


def _adopt(args: Namespace) -> None:
    """Start the warehouse's fact table from the data folder's stored facts."""
    FactTable(_warehouse(args)).adopt(
        read_table(_get_spark_session(), args.data_dir, "insights")
    )


def _sync(args: Namespace) -> int:
    """Replace the entity tables, merge the facts due and publish the views."""
    options = SyncOptions(
        entities=not args.facts_only,
        facts=not args.entities_only,
        views=not args.skip_views,
        client_id=args.client,
    )
    report = sync(_warehouse(args), args.data_dir, _build_load_policy(args), options)
    print(report.status)
    return 0 if report.status == "ok" else 1


def _backfill(args: Namespace) -> None:
    """Load history in capped runs until every client is up to date."""
    landed = read_table(_get_spark_session(), args.data_dir, "landed_insights")
    policy = _build_load_policy(args, default_max_days=_BACKFILL_DAYS)
    runs = backfill(
        FactTable(_warehouse(args)), _tenants(args), landed, policy, args.max_runs
    )
    _report(args, "runs", runs, "client_id", "run_no")


def _breakdowns(args: Namespace) -> None:
    """Merge the saved report pages into one table per breakdown preset."""
    pages = read_table(_get_spark_session(), args.data_dir, "report_pages")
    sync_breakdowns(_warehouse(args), _tenants(args), pages)


def _fields(args: Namespace) -> None:
    """Merge the days due from the saved API answers, with further report fields."""
    sync_report_fields(
        _warehouse(args),
        _tenants(args),
        _read_api_responses(args),
        _build_load_policy(args),
        args.field,
    )


def _levels(args: Namespace) -> None:
    """Merge the saved API answers into one table per report level and period length."""
    sync_levels(_warehouse(args), _tenants(args), _read_api_responses(args))


def _objects(args: Namespace) -> None:
    """Load the objects of the saved API answers, with all their fields, into flat tables."""
    responses = _read_api_responses(args)
    lookups = make_replay_lookup_fetcher(responses)
    sync_open_objects(
        _warehouse(args), _tenants(args), responses, lookups, strict=args.strict
    )


def _repair(args: Namespace) -> None:
    """Fill the days missing inside the stored history from the saved API answers."""
    days = repair_gaps(
        FactTable(_warehouse(args)),
        _tenants(args),
        _read_api_responses(args),
        args.as_of,
    )
    _report(args, "days", days, "client_id", "date_start")


def _stream(args: Namespace) -> None:
    """Keep a table current from the files that land in its source table's folder."""
    job = _STREAMS[args.job](args)
    job.start(table_path(args.data_dir, job.source), args.interval).awaitTermination()


def _audit(args: Namespace) -> None:
    """Show each client's rows per table, loaded days and days behind."""
    spark = _get_spark_session()
    if path_exists(spark, args.warehouse):
        # Opening the tables enters them in a catalog that does not know them yet.
        loaded_tables(_warehouse(args))
    clients = read_table(spark, args.data_dir, "tenants")
    _report(
        args,
        "tables",
        table_row_counts(spark, args.database, clients),
        "client_id",
        "table_name",
    )
    facts = client_rows(spark, args.database, FACT_TABLE)
    _report(args, "coverage", fact_coverage(facts, clients, args.as_of), "client_id")


def _export(args: Namespace) -> None:
    """Bring each client's schema in a relational database up to date."""
    print(
        _build_destinations(args).export(loaded_tables(_warehouse(args))),
        "objects and facts sent",
    )


def _audit_export(args: Namespace) -> None:
    """Show what each client's relational schema holds, and how far it lags behind the warehouse."""
    destinations = _build_destinations(args)
    clients = read_table(_get_spark_session(), args.data_dir, "tenants")
    _report(args, "objects", destinations.contents(), "client_id", "object_name")
    lag = export_lag(
        destinations, FactTable(_warehouse(args)).read(), clients, args.as_of
    )
    _report(args, "lag", lag, "client_id")


def _query(args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = discover_queries()[args.name](_get_spark_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("adloom").getOrCreate()


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.database, args.warehouse, args.grain)


def _tenants(args: Namespace) -> DataFrame:
    return read_tenants(_get_spark_session(), args.data_dir)


def _build_fetcher(args: Namespace) -> Fetcher:
    api = AdsApi(args.api_url, token_from_environment, args.pause)
    return make_paginated_fetcher(api.fetch_page, args.concurrency)


def _build_load_policy(
    args: Namespace, default_max_days: int | None = None
) -> LoadPolicy:
    max_days = default_max_days if args.max_days is None else args.max_days
    return LoadPolicy(
        args.as_of, args.lookback_days, args.history_days, max_days=max_days
    )


def _read_api_responses(args: Namespace) -> DataFrame:
    return read_table(_get_spark_session(), args.data_dir, "api_responses")


def _build_destinations(args: Namespace) -> Destinations:
    login = {
        option: value
        for option in ("user", "password")
        if (value := os.environ.get(f"ADLOOM_JDBC_{option.upper()}"))
    }
    return Destinations(
        _tenants(args),
        lambda destination: Database(
            args.jdbc_url.replace("{destination}", destination), login
        ),
    )


def _report(args: Namespace, name: str, rows: DataFrame, *order: str) -> None:
    """Hand out a whole report: as the table ``name`` under ``--output``, or else line by line."""
    if args.output:
        rows.write.parquet(table_path(args.output, name))
        return
    for line in chain([rows.columns], rows.orderBy(*order).toLocalIterator()):
        print(
            "|", " | ".join("" if value is None else str(value) for value in line), "|"
        )


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    groups = ("data", "warehouse", "today", "load", "api", "fields", "jdbc", "report")
    parsers = [ArgumentParser(add_help=False) for _ in groups]
    data, warehouse, today, load, api, fields, jdbc, report = parsers
    data.add_argument("data_dir", help="folder of the input tables")
    warehouse.add_argument("warehouse", help="folder of the warehouse")
    warehouse.add_argument("--database", default="ads", help="its name in the catalog")
    warehouse.add_argument(
        "--grain", choices=GRAINS, default="month", help="span of a partition"
    )
    today.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="today"
    )
    load.add_argument("--lookback-days", type=int, default=LoadPolicy.lookback_days)
    load.add_argument("--history-days", type=int, help="history of every first load")
    load.add_argument("--max-days", type=int, help="days that one run may take")
    api.add_argument(
        "--api-url", required=True, help="the API's address, with its version"
    )
    api.add_argument(
        "--concurrency", type=int, default=8, help="requests under way at a time"
    )
    api.add_argument(
        "--pause", type=float, default=0, help="seconds to wait before each request"
    )
    fields.add_argument(
        "--field", action="append", default=[], help="a further report field"
    )
    jdbc.add_argument(
        "--jdbc-url", required=True, help="may hold each client's {destination}"
    )
    report.add_argument(
        "--output", help="folder for the report as Parquet; else it is printed"
    )
    return dict(zip(groups, parsers, strict=True))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="adloom", description=__doc__)
    shared = _build_parent_parsers()
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *groups: str) -> ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        parents = [shared[group] for group in groups]
        sub = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        return sub

    sub = command(_accounts, "data", "api")
    sub.add_argument(
        "--output", help="new folder; by default the data folder's ad_accounts"
    )

    sub = command(
        _extract, "data", "warehouse", "today", "load", "api", "fields", "report"
    )
    sub.add_argument(
        "--level", action="append", choices=LEVELS, default=[], help="beside ad"
    )
    sub.add_argument(
        "--load-seq", type=int, required=True, help="higher than any earlier run's"
    )
    sub.add_argument("--preset", action="append", choices=PRESETS, default=[])
    sub.add_argument(
        "--look-up-ads", action="store_true", help="also fetch further ad fields"
    )

    command(_adopt, "data", "warehouse")

    sub = command(_sync, "data", "warehouse", "today", "load")
    halves = sub.add_mutually_exclusive_group()
    halves.add_argument("--entities-only", action="store_true")
    halves.add_argument("--facts-only", action="store_true")
    sub.add_argument("--skip-views", action="store_true")
    sub.add_argument("--client", help="load only this client")

    sub = command(_backfill, "data", "warehouse", "today", "load", "report")
    sub.add_argument("--max-runs", type=int, help="stop after this many runs")

    command(_breakdowns, "data", "warehouse")
    command(_fields, "data", "warehouse", "today", "load", "fields")
    command(_levels, "data", "warehouse")
    command(_repair, "data", "warehouse", "today", "report")

    sub = command(_objects, "data", "warehouse")
    sub.add_argument(
        "--strict", action="store_true", help="fail if an object has no lookup"
    )

    sub = command(_stream, "data", "warehouse")
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )

    command(_audit, "data", "warehouse", "today", "report")
    command(_export, "data", "warehouse", "jdbc")
    command(_audit_export, "data", "warehouse", "today", "jdbc", "report")

    sub = command(_query)
    sub.add_argument("name", choices=discover_queries(), metavar="name")
    sub.add_argument("data_dir", help="folder of the input tables")
    sub.add_argument(
        "--output", help="new folder for the whole result; else its start is shown"
    )

    command(_queries)
    return parser
