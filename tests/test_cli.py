from decimal import Decimal
from pathlib import Path

import pytest

from adloom.cli import main
from adloom.sinks.jdbc import Database
from tests.builders import CLIENTS, make_fact, make_listed_object, report
from tests.support import table, values, write_data_dir


@pytest.fixture
def folder(tmp_path):
    return write_data_dir(
        tmp_path / "data",
        **CLIENTS,
        ads=[make_listed_object(1, 10, created_time="2024-01-01T00:00:00+0100")],
        insights=[
            make_fact("2024-01-20", actions=[{"value": Decimal(3)}]),
            make_fact("2024-01-02", client_id="b"),
        ],
        landed_insights=[report(1, "2024-01-30", "2")],
    )


def test_loads_audits_and_exports_warehouse_per_client(spark, folder, tmp_path, capsys):
    def run(command, *options):
        # Use a new database name per command so that only the warehouse directory is shared.
        return main(
            [
                command,
                folder,
                f"{tmp_path}/warehouse",
                f"--database=cli_{command}",
                *options,
            ]
        )

    as_of_arg = "--as-of=2024-01-30"
    assert run("adopt") == run("sync", as_of_arg) == run("audit", as_of_arg) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|a|ads|1|" in output
    assert "|b|2024-01-02|2024-01-02|1|1|28|behind|" in output

    url_arg = f"--jdbc-url=jdbc:derby:{tmp_path}/{{destination}};create=true"
    assert run("export", url_arg) == 0
    db_a, db_b = (Database(f"jdbc:derby:{tmp_path}/fb_{client}") for client in "ab")
    daily_spend = db_a.query(spark, 'SELECT "spend" FROM client_a.v_resumen_diario')
    assert values(daily_spend) == [(1,), (2,)]
    assert values(
        db_a.query(spark, 'SELECT "value" FROM client_a.insights__actions')
    ) == [(3,)]
    assert values(db_b.query(spark, 'SELECT "client_id" FROM client_b.insights')) == [
        ("b",)
    ]

    assert run("audit-export", as_of_arg, url_arg, "--database=lag") == 0
    assert capsys.readouterr().out.count("in_sync") == 2


def test_long_report_is_not_truncated(spark, tmp_path, capsys):
    data_dir = write_data_dir(
        tmp_path, tenants=[{"client_id": f"client {n}"} for n in range(1200)]
    )
    audit_args = ["audit", data_dir, f"{data_dir}/absent", "--database=absent"]
    assert main(audit_args) == main([*audit_args, f"--output={data_dir}/out"]) == 0
    assert capsys.readouterr().out.count("empty") == 1200
    assert spark.read.parquet(f"{data_dir}/out/coverage.parquet").count() == 1200


def test_stream_processes_new_data_since_last_run(spark, tmp_path):
    for record_id, expected_total in [(1, 1), (2, 3)]:
        rows = [report(record_id, "2024-01-30", str(record_id), ad_id=record_id)]
        landed_df = table(spark, "landed_insights", rows)
        landed_df.write.mode("append").parquet(f"{tmp_path}/landed_insights.parquet")
        main(
            [
                "stream",
                str(tmp_path),
                f"{tmp_path}/live",
                "campaign-totals",
                "--database=live",
            ]
        )
        assert values(spark.table("live.campaign_totals"), "spend_total") == [
            (expected_total,)
        ]


def test_backfill_and_breakdowns_commands_succeed(spark, folder, tmp_path):
    common_args = [folder, f"{tmp_path}/warehouse", "--database=history"]
    date_args = ["--as-of=2024-01-30", "--history-days=10", "--max-days=15"]
    assert (
        main(["backfill", *common_args, *date_args])
        == main(["breakdowns", *common_args])
        == 0
    )
    assert values(spark.table("history.insights"), "spend") == [(2,)]


def test_audit_reports_missing_warehouse_without_creating_it(folder, spark, caplog):
    assert main(["audit", folder, f"{folder}/absent", "--database=absent"]) == 0
    assert "the destination does not exist" in caplog.text
    assert not Path(folder, "absent").exists()


def test_sync_without_matching_clients_exits_with_error(spark, folder, tmp_path):
    assert main(["sync", folder, f"{tmp_path}/warehouse", "--client=nobody"]) == 1
