"""Entity snapshots: each run lists all of an account's objects, and the latest run is current."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.runtime import broadcast_if_small

OBJECT_KEY = ("account_id", "id")


class IncompleteLookupsError(LookupError):
    """Raised when an object's lookup is missing or failed."""


def get_latest_runs(raw_df: DataFrame) -> DataFrame:
    """Return each account's maximum ``load_seq``, including empty snapshots (null ``id``)."""
    return raw_df.groupBy("account_id").agg(F.max("load_seq").alias("load_seq"))


def get_snapshot_rows(raw_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the objects in ``runs`` (one run per account), keeping the latest record per ID."""
    snapshot_df = null_safe_join(
        raw_df, broadcast_if_small(runs), ["account_id", "load_seq"], "left_semi"
    )
    return latest_per_key(
        snapshot_df.filter("id IS NOT NULL"), OBJECT_KEY, ["record_id"]
    )


def get_current_rows(raw_df: DataFrame) -> DataFrame:
    """Return the objects in each account's latest snapshot, with all their columns."""
    return get_snapshot_rows(raw_df, get_latest_runs(raw_df))


def get_current_objects(
    raw_df: DataFrame, id_alias: str, *expressions: str
) -> DataFrame:
    """Return ``account_id``, ``id`` (as ``id_alias``) and ``expressions`` for each current object.

    Only the columns that the expressions need are read and shuffled.
    """
    projected = raw_df.selectExpr("record_id", "load_seq", *OBJECT_KEY, *expressions)
    return (
        get_current_rows(projected)
        .drop("record_id", "load_seq")
        .withColumnRenamed("id", id_alias)
    )


def filter_status(objects: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    """Keep objects whose ``effective_status`` is in ``statuses``, or all if it is empty or None."""
    if not statuses:
        return objects
    if "effective_status" not in objects.columns:
        raise ValueError("cannot filter by status: the table has no effective_status")
    return objects.filter(col("effective_status").isin(*statuses))


def filter_leads_by_ads(leads: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the leads whose ad appears in ``ads`` under the same account."""
    ad_ids = ads.filter("id IS NOT NULL").selectExpr("account_id", "id AS ad_id")
    return null_safe_join(leads, ad_ids, ["account_id", "ad_id"], "left_semi")


def enrich_objects(
    objects: DataFrame, lookups: DataFrame, fields: Sequence[str], strict: bool = False
) -> DataFrame:
    """Update ``fields`` from each object's latest lookup; add ``lookup_state`` and ``error_code``.

    ``lookups`` has ``record_id``, ``account_id``, ``id``, ``error_code`` and the fields. Only
    non-null values from a successful lookup overwrite existing values. With ``strict``, a failed
    or missing lookup raises ``IncompleteLookupsError``.
    """
    lookup_results = lookups.selectExpr(
        *OBJECT_KEY,
        "record_id AS lookup_id",
        "error_code",
        f"CASE WHEN error_code IS NULL THEN struct({', '.join(fields)}) END AS found",
    )
    latest_lookups = latest_per_key(lookup_results, OBJECT_KEY, ["lookup_id"])
    joined = null_safe_join(objects, latest_lookups, OBJECT_KEY, "left")
    merged_cols = {
        name: coalesce(f"found.{name}", name if name in objects.columns else lit(None))
        for name in fields
    }
    enriched = joined.withColumns(merged_cols).selectExpr(
        *dict.fromkeys([*objects.columns, *fields]),
        """CASE WHEN lookup_id IS NULL THEN 'missing'
                WHEN error_code IS NULL THEN 'ok'
                ELSE 'failed' END AS lookup_state""",
        "error_code",
    )
    if strict and (example := enriched.filter("lookup_state != 'ok'").first()):
        raise IncompleteLookupsError(
            f"{example.lookup_state} lookup of object {example.id} in account {example.account_id}"
        )
    return enriched
