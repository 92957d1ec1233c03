import pytest
from adloom.plans.breakdowns import REJECTS_TABLE, QUARANTINE_TABLE, sync_breakdowns
from adloom.sources.tables import read_table, read_tenants
from tests.builders import CLIENTS, make_attempt, body
from tests.support import (
    read_stored_values,
    table,
    values,
    write_data_dir,
)


@pytest.fixture(scope="module")
def tenants(spark, tmp_path_factory):
    return read_tenants(
        spark, write_data_dir(tmp_path_factory.mktemp("clients"), **CLIENTS)
    )


def test_breakdowns_are_keyed_by_dimension_and_invalid_data_is_quarantined(
    spark, warehouse, tenants
):
    def make_record(country, spend):
        return {
            "ad_id": "1",
            "date_start": "2024-01-30",
            "country": country,
            "spend": spend,
        }

    # The malformed values are synthetic test data.
    record_with_actions = make_record("US", "1") | {
        "actions": [{"value": "4"}],
        "website_ctr": "oops",
    }
    rows = [
        make_attempt(
            1,
            body(
                record_with_actions,
                make_record("DE", "1"),
                make_record("DE", "2"),
                make_record("FR", "x"),
            ),
        ),
        make_attempt(2, '{"data":[{"ad_id":'),
        make_attempt(3, body(make_record("BR", "1"), next="more"), request_id=2),
        make_attempt(
            4, body(make_record("IN", "1")), request_id=3, preset="ads_insights_moon"
        ),
    ]
    for _ in range(2):
        sync_breakdowns(
            warehouse, tenants, table(spark, "report_pages", [*rows, *rows])
        )
    assert read_stored_values(
        warehouse, "ads_insights_country", "country", "spend", "actions.value"
    ) == [
        ("DE", 2, None),
        ("US", 1, [4]),
    ]
    assert read_stored_values(warehouse, REJECTS_TABLE, "country", "bad_fields") == [
        ("FR", "spend")
    ]
    assert read_stored_values(warehouse, QUARANTINE_TABLE, "record_id", "reason") == [
        (2, "bad_body"),
        (3, "incomplete_request"),
        (4, "unknown_preset"),
    ]
