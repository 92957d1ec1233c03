from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext

from adloom.operators.normalize import normalize
from adloom.operators.validation import get_valid_reports
from adloom.schemas import LONG, STRING, struct
from adloom.sinks.evolving import EvolvingTable
from adloom.sinks.facts import FactTable
from adloom.sinks.jdbc import Database, RowCountMismatchError
from adloom.sinks.warehouse import Warehouse
from adloom.vocabulary import FACT_KEY
from tests.builders import make_fact, report
from tests.support import reopen_warehouse, simulate_interrupted_commit, table, values


def incoming(spark, *rows):
    return get_valid_reports(table(spark, "landed_insights", rows)).selectExpr(
        "*", "'a' AS client_id"
    )


def test_replace_clears_only_specified_partitions(spark, warehouse):
    clients = ["0042", "", "o'ña/x=1", "kept"]
    target_table = warehouse.table("t", struct(n=LONG, client_id=STRING), ["client_id"])
    target_table.overwrite(
        spark.sql("SELECT 1L n, explode(array(?, ?, ?, ?)) client_id", args=clients)
    )
    partitions = spark.sql("SELECT explode(array(?, ?, ?)) client_id", args=clients[:3])
    target_table.replace(spark.sql("SELECT 2L n, '0042' client_id"), partitions)
    reopened_table = reopen_warehouse(warehouse).table(
        "t", target_table.schema, ["client_id"]
    )
    assert (
        values(target_table.read())
        == values(reopened_table.read())
        == [(1, "kept"), (2, "0042")]
    )


def test_catalog_table_name_collision_is_rejected(spark, tmp_path):
    schema = struct(n=LONG, client_id=STRING)
    owning_warehouse = Warehouse(spark, "namesakes", f"{tmp_path}/a folder")
    owning_warehouse.table("t", schema, ["client_id"])
    owning_warehouse.table("t", schema, ["client_id"])
    spark.sql("CREATE TABLE namesakes.other (n BIGINT, client_id STRING) USING parquet")
    for warehouse, name in [
        (owning_warehouse, "other"),
        (Warehouse(spark, "namesakes", f"{tmp_path}/b"), "t"),
    ]:
        with pytest.raises(ValueError, match="is not a table of the warehouse"):
            warehouse.table(name, schema, ["client_id"])


@pytest.mark.parametrize("grain", ["month", "week", "day"])
def test_merge_is_idempotent_and_order_independent(spark, grain):
    facts = FactTable(Warehouse.scratch(spark, "test", grain))
    facts.adopt(
        table(
            spark,
            "insights",
            [make_fact("2023-06-01"), make_fact("2024-01-05", ad_id=None, clicks=4)],
        )
    )
    original_files = set(facts.read().filter("date_start < '2024'").inputFiles())
    newer_df = incoming(spark, report(1, "2024-01-05", "3", load_seq=3, ad_id=None))
    older_df = incoming(spark, report(2, "2024-01-05", "2", load_seq=2, ad_id=None))
    for batch in (newer_df, older_df, newer_df):
        facts.merge(batch)
    assert values(facts.read(), "date_start", "spend", "clicks") == [
        (date(2023, 6, 1), 1, None),
        (date(2024, 1, 5), 3, None),
    ]
    assert {path for path in original_files if "=2023" in path} < set(
        facts.read().inputFiles()
    )


def test_merge_recovers_from_task_failures(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    updates_df = incoming(
        spark, *(report(n, "2024-01-05", str(n), ad_id=n % 2) for n in range(6))
    )
    facts = FactTable(warehouse).adopt(
        table(spark, "insights", [make_fact("2024-01-06")])
    )
    facts.merge(updates_df.mapInArrow(fail_on_first_attempt, updates_df.schema))
    assert values(facts.read(), "spend") == [(1,), (4,), (5,)]


def test_merge_recovers_from_interrupted_commit_without_data_loss(spark, tmp_path):
    warehouse = Warehouse(spark, "killed", str(tmp_path))
    FactTable(warehouse).adopt(
        table(spark, "insights", [make_fact("2024-01-05"), make_fact("2024-01-06")])
    )
    simulate_interrupted_commit(tmp_path / "insights")

    facts = FactTable(reopen_warehouse(warehouse))
    for record_id in (1, 2):
        facts.merge(incoming(spark, report(record_id, "2024-01-06", "7")))
        assert values(facts.read(), "day(date_start)", "spend") == [(5, 1), (6, 7)]


def test_initial_load_rejects_non_empty_fact_table(spark, warehouse):
    df = table(spark, "insights", [make_fact("2024-01-05")])
    with pytest.raises(ValueError, match="already holds facts"):
        FactTable(warehouse).adopt(df).adopt(df)


def test_fact_table_rejects_mismatched_partition_grain(spark, warehouse):
    FactTable(warehouse).adopt(table(spark, "insights", [make_fact("2024-01-05")]))
    for daily_warehouse in (
        Warehouse(spark, warehouse.database, warehouse.location, "day"),
        reopen_warehouse(warehouse, "day"),
    ):
        with pytest.raises(ValueError, match="report_day"):
            FactTable(daily_warehouse)


def test_merge_replaces_child_rows_of_updated_parent(spark, warehouse):
    facts = FactTable(warehouse, child_lists=["actions"])
    initial_actions = [{"value": Decimal(n)} for n in range(3)]
    days = ["2023-11-05", "2023-12-05", "2024-01-05"]
    facts.adopt(
        table(
            spark, "insights", [make_fact(day, actions=initial_actions) for day in days]
        )
    )
    facts.merge(
        incoming(
            spark, report(1, days[1]), report(2, days[2], actions=[{"value": "9"}])
        )
    )
    children = facts.read_children("actions")
    assert values(children, "month(date_start)", "value") == [
        (1, 9),
        (11, 0),
        (11, 1),
        (11, 2),
    ]


def test_schema_evolution_adds_columns_as_null_in_older_rows(spark, warehouse):
    first_batch = spark.sql("SELECT 1L AS load_seq, map('spend', '1') AS record")
    second_batch = spark.sql(
        "SELECT 2L AS load_seq, map('spend', '2', 'Spend', 'x', 'rank', '') AS record"
    )
    for batch in (first_batch, second_batch, first_batch):
        records = EvolvingTable(warehouse, "records", struct(load_seq=LONG))
        records.append(batch)
    assert values(records.read(), "spend", records.column_of("Spend"), "rank") == [
        ("1", None, None),
        ("1", None, None),
        ("2", "x", ""),
    ]


def test_thousands_of_fields_are_stored_and_profiled(spark, warehouse):
    records = EvolvingTable(warehouse, "records", struct(load_seq=LONG))
    records.append(
        spark.range(6000).selectExpr("id AS load_seq", "map('f' || id, 'x') AS record")
    )
    profile = values(
        records.profile(), "count(*)", "max(filled_rows)", "min(null_rows)"
    )
    assert profile == [(6000, 1, 5999)]
    assert values(records.read(["f5999"]).dropna()) == [(5999, "x")]


def test_partition_filter_falls_back_to_join_above_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr("adloom.sinks.table.MAX_NAMED_PARTITIONS", 1)
    rows = [
        make_fact(day, client_id=client)
        for client in ("", "b")
        for day in ("2023-12-01", "2024-01-01")
    ]
    facts = FactTable(warehouse).adopt(table(spark, "insights", rows))
    updates = [row | {"spend": Decimal(2), "load_seq": 2} for row in (rows[0], rows[3])]
    assert values(
        facts.read(facts.merge(table(spark, "insights", updates))), "spend"
    ) == [(2,), (2,)]
    assert values(facts.read(), "spend") == [(1,), (1,), (2,), (2,)]


def test_jdbc_export_round_trips_and_replaces_previous_export(spark):
    entries = [
        {"action_type": ' ñ"\n😀 ', "value": Decimal("-0.000001")},
        None,
        {"action_type": ""},
    ]
    rows = [
        make_fact("2024-01-05", "999999999999.999999", ad_id=2**63 - 1, actions=entries)
    ]
    flat_tables = normalize(
        table(spark, "insights", rows), "insights", ["client_id", *FACT_KEY]
    )
    database = Database.of_session(spark)
    for _ in range(2):
        database.replace_tables(spark, flat_tables)
    for name, exported_df in flat_tables.items():
        assert values(database.query(spark, f"SELECT * FROM {name}")) == values(
            exported_df
        )


@pytest.mark.parametrize("faulty_loads", [1, 3])
def test_jdbc_export_detects_duplicate_inserts(spark, monkeypatch, faulty_loads):
    source_df = spark.sql("SELECT 'a' AS client_id")
    original_load = Database._load
    faults = [True] * faulty_loads

    def load_with_duplicates(self, name, df):
        original_load(self, name, df.union(df) if faults and faults.pop() else df)

    monkeypatch.setattr(Database, "_load", load_with_duplicates)
    database = Database.of_session(spark)
    if faulty_loads == 3:
        with pytest.raises(RowCountMismatchError):
            database.replace_tables(spark, {"t": source_df})
    else:
        database.replace_tables(spark, {"t": source_df})
        assert values(database.query(spark, "SELECT * FROM t")) == [("a",)]
