"""Match clients to the ad accounts that the agency can access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from adloom.runtime import broadcast_if_small, listed, materialize


class AccountsNotFoundError(LookupError):
    """Raised when a client's configured account is not accessible."""


def build_account_lookup(ad_accounts: DataFrame) -> DataFrame:
    """Return ``account_id``, ``list_pos`` and ``time_zone`` from each account's first entry.

    The account ID falls back to ``id`` if ``account_id`` is null or empty, with ``act_`` stripped.
    """
    normalized_id = expr("replace(coalesce(nullif(account_id, ''), id), 'act_', '')")
    return (
        ad_accounts.withColumn("account_id", normalized_id)
        .filter("account_id != ''")
        .groupBy("account_id")
        .agg(
            F.min("list_pos").alias("list_pos"),
            min_by("time_zone", "list_pos").alias("time_zone"),
        )
    )


def resolve_accounts(
    tenants: DataFrame, ad_accounts: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per client with a ``state`` of ``resolved``, ``skipped`` or ``not_found``.

    A client without a configured account is skipped. With ``strict``, accounts that are
    configured but not accessible raise ``AccountsNotFoundError``.
    """
    clients = tenants.distinct().selectExpr(
        "client_id",
        "account_id AS configured_account",
        "replace(account_id, 'act_', '') AS wanted",
        "coalesce(database_name, concat('fb_', client_id)) AS destination",
        "initial_load_days",
    )
    joined = clients.join(
        build_account_lookup(ad_accounts), expr("wanted = account_id"), "left"
    )
    resolution_df = joined.selectExpr(
        "client_id",
        """CASE WHEN coalesce(configured_account, '') = '' THEN 'skipped'
                WHEN account_id IS NULL THEN 'not_found'
                ELSE 'resolved' END AS state""",
        "account_id",
        "list_pos",
        "time_zone",
        "destination",
        "configured_account",
        "initial_load_days",
    )
    if strict and (missing := listed(resolution_df.filter("state = 'not_found'"))):
        account_labels = sorted(
            f"{row.configured_account!r} of {row.client_id}" for row in missing
        )
        raise AccountsNotFoundError(
            f"accounts not accessible: {', '.join(account_labels)}"
        )
    return resolution_df


def get_resolved_tenants(resolution_df: DataFrame) -> DataFrame:
    """Return the clients with a resolved account, materialized for reuse in downstream joins."""
    columns = ["client_id", "account_id", "destination", "initial_load_days"]
    return materialize(resolution_df.filter("state = 'resolved'").select(*columns))


def route_to_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Join on ``account_id`` to add ``client_id``, fanning rows out to each account's clients."""
    return df.join(
        broadcast_if_small(tenants.select("account_id", "client_id")), "account_id"
    )
