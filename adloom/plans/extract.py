"""Extract listings and report windows for all clients into the landing tables.

The landing tables are the inputs to the load jobs. Only records from complete requests are
written: a partial listing would be treated as a full snapshot, and the missing objects would
appear deleted. Breakdown reports are written as raw pages, including failures, and are filtered
at load time.

All other responses are also stored in full in ``api_responses``. Undeclared fields and reports
with a different level or period length are loaded from there.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    expr,
    from_json,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from adloom.functions.parsing import is_well_formed
from adloom.operators.accounts import route_to_tenants
from adloom.operators.incremental import LoadPolicy, report_windows
from adloom.operators.keyed import (
    null_safe_join,
    union_with_label,
    union_all,
    with_group_aggregates,
)
from adloom.runtime import path_exists, map_concurrently, stage_dataframe
from adloom.schemas import (
    AD_LOOKUP_FIELDS,
    ENTITY_SCHEMAS,
    INPUT_SCHEMAS,
    LONG,
    REPORT_SCHEMA,
    to_landing_schema,
    string_struct,
)
from adloom.sources.fetch import Fetcher
from adloom.sources.lookups import batch_ids, make_live_lookup_fetcher
from adloom.sources.pages import read_page_records, summarize_request_completeness
from adloom.sources.requests import (
    LOOKUP_EDGE,
    REPORT_EDGE,
    ListingSpec,
    ReportSpec,
    listing_requests,
    report_requests,
    with_arguments,
)
from adloom.sources.tables import read_table, table_path
from adloom.vocabulary import validate_choices

_REJECT_COLUMNS = ("account_id", "load_seq", "bad_fields", "text")
_LANDING_ORDER = ("request_id", "page_no", "record_id", "pos", "account_id", "id")


@dataclass(frozen=True)
class ExtractSpec:
    """Extraction settings. Defaults to all five entity types and the base daily ad report.

    ``lookups`` maps each entity type to additional fields to fetch for its listed objects.
    """

    listings: Mapping[str, ListingSpec] = field(
        default_factory=lambda: dict.fromkeys(ENTITY_SCHEMAS, ListingSpec())
    )
    reports: Sequence[ReportSpec] = (ReportSpec(),)
    lookups: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if "leads" in self.listings and "ads" not in self.listings:
            raise ValueError("leads go by ad, so ads must be listed too")
        validate_choices("listed kind of object", self.lookups, self.listings)
        if len({(report.preset, report.level) for report in self.reports}) < len(
            self.reports
        ):
            raise ValueError(
                "reports with the same preset and level would land in the same table"
            )
        if any(report.preset and report.level != "ad" for report in self.reports):
            raise ValueError("the tables of breakdown reports hold the ad level only")
        if not self.listings and not self.reports:
            raise ValueError("nothing to extract")


def extract(
    runs: DataFrame,
    fetcher: Fetcher,
    policy: LoadPolicy,
    landing_dir: str,
    load_seq: int,
    spec: ExtractSpec | None = None,
) -> DataFrame:
    """Fetch the data for the clients' ``runs`` and append it to the tables in ``landing_dir``.

    ``runs`` contains each client's ``account_id``, ``start_date`` and ``end_date``, as planned by
    ``FactLoad.plan``. Returns counts of requests, complete requests, pages and records per client
    and edge.
    """
    spec = spec or ExtractSpec()
    if policy.step_days != 1 and any(report.preset for report in spec.reports):
        raise ValueError("the tables of breakdown reports hold single days only")
    attempts, outcomes = _fetch_all(runs, fetcher, policy, load_seq, spec)
    tables = {name: _build_snapshot(attempts, outcomes, name) for name in spec.listings}
    tables["landed_insights"] = _build_report_rows(attempts, outcomes)
    rejects = {name: df.select(*_REJECT_COLUMNS) for name, df in tables.items()}
    tables = {name: df.filter("bad_fields IS NULL") for name, df in tables.items()}
    tables["landing_rejects"] = union_with_label(rejects, "table_name").filter(
        "bad_fields IS NOT NULL"
    )
    tables["report_pages"] = attempts.filter("preset IS NOT NULL")
    tables["api_responses"] = with_arguments(attempts.filter("preset IS NULL"))
    for entity, fields in spec.lookups.items():
        responses = make_live_lookup_fetcher(fields, fetcher)(
            batch_ids(tables[entity].filter("id IS NOT NULL"))
        )
        tables["api_responses"] = union_all(
            [tables["api_responses"], _lookups_to_pages(responses, load_seq)]
        )
        if entity == "ads":
            field_exprs = (
                f"string(record['{name}']) AS {name}" for name in AD_LOOKUP_FIELDS
            )
            tables["ad_lookups"] = responses.selectExpr(
                "*", "bigint(id) AS ad_id", *field_exprs
            )
    map_concurrently(
        runs.sparkSession,
        lambda name: _append_to_landing(tables[name], landing_dir, name),
        tables,
    )

    totals = outcomes.groupBy("account_id", "edge").agg(
        expr("count(*) AS requests"),
        expr("count_if(complete) AS complete_requests"),
        expr("coalesce(sum(kept_pages), 0) AS pages"),
        expr("coalesce(sum(records), 0) AS records"),
    )
    return route_to_tenants(totals, runs).select("client_id", *totals.columns)


def _fetch_all(
    runs: DataFrame,
    fetcher: Fetcher,
    policy: LoadPolicy,
    load_seq: int,
    spec: ExtractSpec,
) -> tuple[DataFrame, DataFrame]:
    """Fetch listings and reports, then fetch the leads for each listed ad."""
    windows = report_windows(runs, policy).filter("in_capped_run")
    listings = {
        name: listing for name, listing in spec.listings.items() if name != "leads"
    }
    initial_requests = [
        *(
            listing_requests(runs, name, listing, load_seq)
            for name, listing in listings.items()
        ),
        *(report_requests(windows, report, load_seq) for report in spec.reports),
    ]
    attempts, outcomes = _fetch(union_all(initial_requests), fetcher)
    if "leads" not in spec.listings:
        return attempts, outcomes
    ads = (
        _build_snapshot(attempts, outcomes, "ads")
        .selectExpr("account_id", "id AS ad_id")
        .dropna()
    )
    lead_requests = listing_requests(ads, "leads", spec.listings["leads"], load_seq)
    lead_attempts, lead_outcomes = _fetch(lead_requests, fetcher)
    return attempts.unionByName(lead_attempts), outcomes.unionByName(lead_outcomes)


def _fetch(requests: DataFrame, fetcher: Fetcher) -> tuple[DataFrame, DataFrame]:
    """Return the attempts and per-request outcomes. A request with no response is incomplete."""
    requests = stage_dataframe(requests, "requests")
    attempts = fetcher(requests)
    outcomes = requests.join(
        summarize_request_completeness(attempts), "request_id", "left"
    )
    return attempts, stage_dataframe(
        outcomes.fillna(False, "complete"), "request_outcomes"
    )


def _parse_records(attempts: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into the landing schema, setting fields of an unexpected type to null.

    A malformed ID must be distinguishable from a missing one, so affected records list the
    invalid fields in ``bad_fields`` and keep their raw values in ``text``.
    """
    id_columns = [f.name for f in to_landing_schema(schema) if f.dataType == LONG]
    id_checks = ", ".join(
        f"if({is_well_formed(name, LONG)} IS FALSE, '{name}', NULL)"
        for name in id_columns
    )
    bad_fields = expr(f"nullif(concat_ws(',', {id_checks or 'NULL'}), '')")
    raw_json = when(bad_fields.isNotNull(), to_json(struct(*schema.names)))
    column_exprs = {"bad_fields": bad_fields, "text": raw_json} | {
        f.name: (
            from_json(f.name, f.dataType)
            if isinstance(f.dataType, ArrayType | StructType)
            else col(f.name).try_cast(f.dataType)
        )
        for f in to_landing_schema(schema)
    }
    pages = attempts.select(
        "request_id", "page_no", "record_id", "account_id", "load_seq", "body"
    )
    return read_page_records(pages, string_struct(*schema.names)).withColumns(
        column_exprs
    )


def _build_snapshot(attempts: DataFrame, outcomes: DataFrame, entity: str) -> DataFrame:
    """Return the objects of each fully listed account, or a row with a null ID if it has none."""
    required_edges = ["ads", "leads"] if entity == "leads" else [entity]
    run_key = ["account_id", "load_seq"]
    outcomes_by_run = outcomes.filter(col("edge").isin(required_edges)).groupBy(
        *run_key
    )
    complete_runs = (
        outcomes_by_run.agg(every("complete").alias("whole"))
        .filter("whole")
        .select(*run_key)
    )
    records = _parse_records(
        attempts.filter(col("edge") == entity), ENTITY_SCHEMAS[entity]
    )
    empty_runs = null_safe_join(
        complete_runs, records.select(*run_key).distinct(), run_key, "left_anti"
    )
    return union_all(
        [null_safe_join(records, complete_runs, run_key, "left_semi"), empty_runs]
    )


def _build_report_rows(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each account's daily ad rows before its first failed day.

    Later rows are excluded because they would advance the cursor past the failure.
    """
    daily_outcomes = with_arguments(outcomes).filter(
        f"edge = '{REPORT_EDGE}' AND preset IS NULL "
        "AND report_level = 'ad' AND since_date = until_date"
    )
    failed_on = expr("min(report_day) FILTER (WHERE NOT complete) AS failed_on")
    before_failure = with_group_aggregates(
        daily_outcomes, ["account_id"], failed_on
    ).filter("failed_on IS NULL OR report_day < failed_on")
    pages = null_safe_join(
        attempts, before_failure.select("request_id"), ["request_id"], "left_semi"
    )
    now = expr("convert_timezone('UTC', localtimestamp())")
    return _parse_records(pages, REPORT_SCHEMA).withColumn("loaded_at", now)


def _lookups_to_pages(responses: DataFrame, load_seq: int) -> DataFrame:
    """Convert each returned object to its own single-page lookup response."""
    return responses.filter("record IS NOT NULL").selectExpr(
        f"xxhash64(account_id, id, {load_seq:d}L) AS request_id",
        "account_id",
        f"{load_seq:d}L AS load_seq",
        f"'{LOOKUP_EDGE}' AS edge",
        "id AS object_id",
        "1 AS page_no",
        "to_json(struct(array(record) AS data)) AS body",
    )


def _append_to_landing(df: DataFrame, landing_dir: str, name: str) -> None:
    """Append sorted rows to a landing table, with increasing record IDs above its current max."""
    spark = df.sparkSession
    path = table_path(landing_dir, name)
    schema = INPUT_SCHEMAS[name]
    last_id = 0
    if path_exists(spark, path):
        last_id = (
            read_table(spark, landing_dir, name).agg(F.max("record_id")).first()[0] or 0
        )
    record_id = monotonically_increasing_id() + (last_id + 1)
    sort_columns = [column for column in _LANDING_ORDER if column in df.columns]
    numbered = df.orderBy(*sort_columns).withColumn("record_id", record_id)
    numbered.select(*schema.names).write.mode("append").parquet(path)
