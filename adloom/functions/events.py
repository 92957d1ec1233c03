"""Shared SQL predicates, expressions and keys for the delivery event log."""

from pyspark.sql import DataFrame

IS_CLICK = "event_type = 'click'"
IS_IMPRESSION = "event_type IN ('view', 'click')"
IS_CONVERSION = "event_type IN ('signup', 'purchase')"
IS_ACTION = "event_type IN ('click', 'signup', 'purchase')"
EVENT_DATE_EXPR = "to_date(ts) AS date_start"

CAMPAIGN_KEY = ("account_id", "campaign_id")
PERSON_KEY = ("account_id", "person_id")

# A journey is one person's interactions with one campaign. An event needs both IDs to belong to one.
JOURNEY_KEY = ("account_id", "campaign_id", "person_id")
HAS_JOURNEY_KEY = "campaign_id IS NOT NULL AND person_id IS NOT NULL"


def deduplicate_events(events: DataFrame, *expressions: str) -> DataFrame:
    """Select ``event_id`` and the given expressions, returning one row per event.

    Duplicates are exact copies, so they can be dropped after the projection: only the required
    columns are shuffled, and duplicates within a task are removed before the shuffle.
    """
    return events.selectExpr("event_id", *expressions).distinct()
