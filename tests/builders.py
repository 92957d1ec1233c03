"""Builders for individual input rows. All test data is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

TODAY = date(2024, 1, 30)
NOON = datetime(2024, 1, 1, 12)

CLIENTS = {
    "tenants": [
        {"client_id": "a", "account_id": "act_1", "initial_load_days": 30},
        {"client_id": "b", "account_id": "2", "initial_load_days": 30},
        {"client_id": "lost", "account_id": "9"},
        {"client_id": "draft"},
    ],
    "ad_accounts": [{"list_pos": 1, "account_id": "1"}, {"list_pos": 2, "id": "act_2"}],
}


def make_listed_object(record_id, object_id, load_seq=1, account_id="1", **fields):
    return {
        "record_id": record_id,
        "id": object_id,
        "load_seq": load_seq,
        "account_id": account_id,
        **fields,
    }


def report(record_id, day, spend="1", load_seq=1, account_id="1", ad_id=1, **fields):
    return {
        "record_id": record_id,
        "account_id": account_id,
        "load_seq": load_seq,
        "loaded_at": NOON,
        "campaign_id": 1,
        "ad_id": ad_id,
        "date_start": day,
        "spend": spend,
        **fields,
    }


def make_fact(day, spend="1", client_id="a", campaign_id=1, ad_id=1, **fields):
    return {
        "client_id": client_id,
        "account_id": "2" if client_id == "b" else "1",
        "load_seq": 1,
        "campaign_id": campaign_id,
        "ad_id": ad_id,
        "date_start": date.fromisoformat(str(day)),
        "spend": None if spend is None else Decimal(spend),
        **fields,
    }


def event(event_id, event_type, days=0, person_id=1, campaign_id=1, **fields):
    ts = NOON + timedelta(days)
    return {
        "event_id": event_id,
        "event_type": event_type,
        "ts": ts,
        "received_at": ts,
        "account_id": "1",
        "campaign_id": campaign_id,
        "person_id": person_id,
        **fields,
    }


def body(*records, next=None):
    return json.dumps({"data": records, "paging": {"next": next}})


def make_attempt(
    record_id,
    response_body,
    request_id=1,
    page_no=1,
    preset="ads_insights_country",
    **fields
):
    return {
        "record_id": record_id,
        "request_id": request_id,
        "page_no": page_no,
        "account_id": "1",
        "load_seq": 1,
        "preset": preset,
        "report_day": TODAY,
        "body": response_body,
        **fields,
    }
