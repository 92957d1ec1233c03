import logging
from dataclasses import replace
from datetime import date

import pytest

from adloom.operators.accounts import AccountsNotFoundError, resolve_accounts
from adloom.operators.history import build_version_history
from adloom.operators.normalize import normalize
from adloom.operators.snapshots import (
    IncompleteLookupsError,
    enrich_objects,
    filter_status,
)
from adloom.operators.validation import (
    fill_missing_keys,
    is_real_campaign,
    get_rejected_reports,
    report_fields,
    get_valid_reports,
)
from tests.builders import CLIENTS, make_listed_object, report
from tests.support import table, values

SUNDAY = date(2023, 12, 24)


def test_strict_resolution_reports_missing_accounts(spark):
    tables = {name: table(spark, name, rows) for name, rows in CLIENTS.items()}
    with pytest.raises(AccountsNotFoundError, match="'9' of lost"):
        resolve_accounts(**tables, strict=True)


def test_status_filter_is_optional_but_requires_status_column(spark):
    creatives = table(spark, "ad_creatives", [make_listed_object(1, "1")])
    assert (
        filter_status(creatives, []).count()
        == filter_status(creatives, None).count()
        == 1
    )
    with pytest.raises(ValueError, match="effective_status"):
        filter_status(creatives, ["ACTIVE"])


@pytest.mark.parametrize(("ad", "state"), [(1, None), (2, "failed"), (3, "missing")])
def test_strict_enrichment_requires_latest_lookup_to_succeed(spark, ad, state):
    ads = table(spark, "ads", [make_listed_object(1, ad, name="old")])
    lookup_rows = [
        {"record_id": 1, "account_id": "1", "ad_id": 1, "name": ""},
        {"record_id": 2, "account_id": "1", "ad_id": 2, "name": "new"},
        {"record_id": 3, "account_id": "1", "ad_id": 2, "error_code": 17},
    ]
    lookups = table(spark, "ad_lookups", lookup_rows).withColumnRenamed("ad_id", "id")
    if state is None:
        assert values(enrich_objects(ads, lookups, ["name"], strict=True), "name") == [
            ("",)
        ]
    else:
        with pytest.raises(IncompleteLookupsError, match=state):
            enrich_objects(ads, lookups, ["name"], strict=True)


def test_dimensions_come_only_from_a_known_preset():
    selected_fields = ["spend", "country", "placement", "ad_id", "spend"]
    assert report_fields(selected_fields, "ads_insights_age_and_gender") == [
        "spend",
        "ad_id",
        "age",
        "gender",
    ]
    with pytest.raises(ValueError, match="unknown preset"):
        report_fields(selected_fields, "ads_insights_moon")


def test_placeholders_are_not_real_campaigns(spark):
    records = spark.sql(
        """SELECT explode(array(NULL, 'nope', 'no', '12', 'No1')) AS campaign_id,
                  '' AS adset_id, string(NULL) AS ad_id, 'x' AS date_start"""
    )
    real_campaigns = fill_missing_keys(records).filter(is_real_campaign())
    assert values(real_campaigns, "campaign_id", "adset_id", "ad_id") == [
        (campaign, "", "no_ad_id") for campaign in ("12", "No1", "no")
    ]


def test_report_rows_are_either_valid_or_rejected_with_reasons(spark):
    # The malformed values are synthetic test data.
    rows = [
        report(1, "2024-01-05", actions=[{"value": "oops"}, None]),
        report(2, None, "12,50", clicks="1.5"),
    ]
    landed_df = table(spark, "landed_insights", rows)
    assert values(get_valid_reports(landed_df), "record_id", "actions.value") == [
        (1, [None, None])
    ]
    assert values(get_rejected_reports(landed_df), "spend", "bad_fields") == [
        ("12,50", "clicks,date_start,spend")
    ]


def test_reappearing_campaign_starts_new_version(spark):
    budget_by_run = {1: "5", 2: "5", 4: "5", 7: "6"}
    rows = [
        make_listed_object(run, 1, run, daily_budget=budget)
        for run, budget in budget_by_run.items()
    ]
    campaigns = table(
        spark, "campaigns", [*rows, make_listed_object(9, None, load_seq=3)]
    )
    history = build_version_history(campaigns, ["daily_budget"])
    assert values(history, "from_load_seq", "to_load_seq") == [
        (1, 3),
        (4, 7),
        (7, None),
    ]


def test_normalize_flattens_nested_structs_and_arrays(spark):
    nested_df = spark.sql("""SELECT 1 AS id, named_struct('a.b', 2, 'parts', array(
               NULL, named_struct('id', 7, 'grid', array(array(8, 9))))) AS box""")
    tables = {
        name: (df.columns, values(df))
        for name, df in normalize(nested_df, "t", ["id"]).items()
    }
    assert tables == {
        "t": (["id", "box__a.b"], [(1, 2)]),
        "t__box__parts": (["id", "pos", "box__parts__id"], [(1, 0, None), (1, 1, 7)]),
        "t__box__parts__grid": (["id", "pos", "pos_2"], [(1, 1, 0)]),
        "t__box__parts__grid__value": (
            ["id", "pos", "pos_2", "pos_3", "value"],
            [(1, 1, 0, 0, 8), (1, 1, 0, 1, 9)],
        ),
    }
