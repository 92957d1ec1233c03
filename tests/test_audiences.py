"""Tests for reach, funnels and identity resolution. All contact details are synthetic."""

import random
import re
import string

import numpy as np
import pytest

from adloom.audiences import queries
from adloom.audiences.identities import resolve_lead_identities
from adloom.audiences.reach import conversion_funnel
from adloom.operators.snapshots import get_current_rows
from adloom.sources.tables import read_table
from tests.builders import event, make_listed_object
from tests.support import get_data_dir, connect_duckdb, table, values

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EXACT_REACH_SQL = """
    SELECT CASE grouping(campaign_id, adset_id, ad_id)
               WHEN 0 THEN 'ad' WHEN 1 THEN 'adset' WHEN 3 THEN 'campaign' ELSE 'account' END,
           account_id, campaign_id, adset_id, ad_id,
           count(DISTINCT person_id), count(DISTINCT person_id) FILTER (event_type = 'click')
    FROM ad_events WHERE event_type IN ('view', 'click') AND person_id IS NOT NULL
    GROUP BY account_id, ROLLUP (campaign_id, adset_id, ad_id)
"""
EXACT_ROLLING_REACH_SQL = """
    WITH visits AS (
        SELECT DISTINCT account_id, campaign_id, ts::DATE AS day, person_id FROM ad_events
        WHERE event_type IN ('view', 'click') AND person_id IS NOT NULL
    )
    SELECT d.*, count(DISTINCT person_id) FILTER (d.day = v.day),
           count(DISTINCT person_id) FILTER (d.day - v.day < 7), count(DISTINCT person_id)
    FROM (SELECT DISTINCT account_id, campaign_id, day FROM visits) d
    JOIN visits v USING (account_id, campaign_id)
    WHERE d.day - v.day BETWEEN 0 AND 27 GROUP BY ALL
"""


@pytest.mark.parametrize(
    ("query", "exact_sql", "keys"),
    [
        (queries.approx_reach, EXACT_REACH_SQL, 5),
        (queries.approx_rolling_reach, EXACT_ROLLING_REACH_SQL, 3),
    ],
    ids=["whole log", "rolling"],
)
@pytest.mark.parametrize("large", [True, False])
def test_approx_reach_is_close_to_exact_count(
    spark, folders, query, exact_sql, keys, large
):
    data_dir = get_data_dir("sf0.1") if large else folders["odd"]
    exact_counts = {
        row[:keys]: row[keys:]
        for row in connect_duckdb(data_dir).execute(exact_sql).fetchall()
    }
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    expected = np.array([exact_counts[row[:keys]] for row in rows])
    error = np.abs(np.array([row[keys:] for row in rows]) - expected)
    assert ((error <= np.maximum(0.05 * expected, 1)).mean(axis=0) >= 0.95).all()
    assert (error <= np.maximum(0.15 * expected, 5)).all()
    assert not error[expected == 0].any()


def test_funnel_counts_valid_steps_after_out_of_order_signup_or_purchase(spark):
    journeys = {
        1: ["purchase", "signup", "click", "signup", "view", "purchase"],
        2: ["signup", "click", "purchase", "signup"],
        3: ["view", "signup", "purchase"],
    }
    rows = [
        event(10 * person_id + step, event_type, person_id=person_id)
        for person_id, event_types in journeys.items()
        for step, event_type in enumerate(event_types)
    ]
    assert values(conversion_funnel(table(spark, "ad_events", rows))) == [
        ("1", 1, 3, 2, 2, 1)
    ]


def extract_contacts(lead):
    contacts = set()
    for entry in filter(None, lead.field_data or []):
        for value in filter(None, entry["values"] or []):
            if entry.name == "email":
                contacts.add(
                    (lead.account_id, "email", value.strip(" ").translate(LOWER_CASE))
                )
            elif entry.name == "phone_number":
                contacts.add((lead.account_id, "phone", re.sub("[^0-9]", "", value)))
    return {contact for contact in contacts if contact[2]}


def reference_identity_resolution(leads):
    components = []
    for lead in leads:
        members, contacts = {(lead.account_id, lead.id)}, extract_contacts(lead)
        for other in [component for component in components if component[1] & contacts]:
            components.remove(other)
            members, contacts = members | other[0], contacts | other[1]
        components.append((members, contacts))
    return sorted(
        (*lead, min(members)[1], len(members))
        for members, _ in components
        for lead in members
    )


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_identity_resolution_matches_reference_implementation(spark, folders, tables):
    leads = get_current_rows(read_table(spark, folders[tables], "leads")).collect()
    assert values(
        queries.lead_identities(spark, folders[tables])
    ) == reference_identity_resolution(leads)


def test_long_chains_and_widely_shared_contacts_each_resolve_to_one_identity(spark):
    def make_lead(lead_id, account_id="1", **form_fields):
        entries = [
            {"name": name, "values": field_values}
            for name, field_values in form_fields.items()
        ]
        return make_listed_object(
            lead_id, lead_id, account_id=account_id, field_data=entries
        )

    ids = random.Random(1).sample(range(300), 300)
    rows = [
        make_lead(lead_id, email=[f"{n}@mail.example", f" {n + 1}@MAIL.example"])
        for n, lead_id in enumerate(ids)
    ]
    rows += [
        make_lead(lead_id, phone_number=["0-0", "n/a"]) for lead_id in range(300, 800)
    ]
    rows += [
        make_lead(800, email=["00"], phone_number=["n/a"]),
        make_lead(801, "2", phone_number=["00"]),
    ]
    identities = (
        resolve_lead_identities(table(spark, "leads", rows)).drop("id").distinct()
    )
    assert values(identities) == [
        ("1", 0, 300),
        ("1", 300, 500),
        ("1", 800, 1),
        ("2", 801, 1),
    ]
