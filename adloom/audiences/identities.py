"""Identity resolution for leads."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regexp_replace, translate, trim

from adloom.functions.text import all_answers
from adloom.operators.components import connected_components
from adloom.operators.keyed import null_safe_join, union_all, with_group_aggregates
from adloom.operators.snapshots import OBJECT_KEY


def extract_lead_contacts(leads: DataFrame) -> DataFrame:
    """Extract each lead's emails (trimmed and lowercased) and phone numbers (digits only)."""
    normalized_contacts = {
        "email": translate(
            trim("answer"), string.ascii_uppercase, string.ascii_lowercase
        ),
        "phone_number": regexp_replace("answer", "[^0-9]", ""),
    }
    contacts = union_all(
        leads.withColumn("answer", explode(all_answers(question))).select(
            *OBJECT_KEY, lit(question).alias("kind"), contact.alias("contact")
        )
        for question, contact in normalized_contacts.items()
    )
    return contacts.filter("contact != ''")


def resolve_lead_identities(leads: DataFrame) -> DataFrame:
    """Return the minimum lead ID and lead count of each lead's identity cluster.

    A cluster holds the leads in an account that are transitively connected by shared contacts.
    Each lead is linked only to the minimum lead ID with the same contact, so the edge count stays
    linear rather than quadratic for hot keys such as a junk email address.
    """
    contact_key = ["account_id", "kind", "contact"]
    with_min_id = with_group_aggregates(
        extract_lead_contacts(leads), contact_key, F.min("id").alias("low")
    )
    edges = with_min_id.filter("id > low").withColumnRenamed("id", "high")
    components = connected_components(edges, ["account_id"]).withColumnRenamed(
        "high", "id"
    )
    resolved_leads = null_safe_join(
        leads.select(*OBJECT_KEY), components, OBJECT_KEY, "left"
    ).selectExpr(*OBJECT_KEY, "coalesce(low, id) AS person_lead_id")
    duplicate_counts = components.groupBy(
        "account_id", col("low").alias("person_lead_id")
    ).count()
    return null_safe_join(
        resolved_leads, duplicate_counts, ["account_id", "person_lead_id"], "left"
    ).selectExpr(*resolved_leads.columns, "coalesce(count, 0) + 1 AS person_leads")
