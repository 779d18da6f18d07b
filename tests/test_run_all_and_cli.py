import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.cli import CommandContext, build_parser
from tallyhouse.jobs.run_all import INPUTS, run_all
from tallyhouse.plans import get_sql_definitions
from tallyhouse.plans.dates import AS_OF, RANKING_PERIOD
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import SchemaMismatchError, read_table
from tallyhouse.streaming.landing import LandingZone
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    failing_commit,
    reopen_store,
    query_rows,
)

SQL_DEFINITIONS = get_sql_definitions()


@pytest.fixture
def cli(spark):
    def run(*argv):
        args = build_parser().parse_args(list(map(str, argv)))
        args.handler(CommandContext(spark, args))

    return run


def test_resumed_run_keeps_original_as_of_date(store, tiny_data):
    assert date.today() != AS_OF
    with failing_commit(after=6):
        run_all(store, tiny_data, AS_OF, RANKING_PERIOD)
    resumed_jobs = run_all(reopen_store(store), tiny_data, None, RANKING_PERIOD)
    assert resumed_jobs == ["monthly_report", "top_sellers"]
    expected = query_rows(tiny_data, SQL_DEFINITIONS["monthly_sales_report"])
    assert_rows_equal(reopen_store(store).read(Table("monthly_report")), expected)


def test_changed_input_reruns_dependent_jobs_for_same_date(store, tiny_data, tmp_path):
    for name in INPUTS:
        shutil.copyfile(f"{tiny_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    run_all(store, str(tmp_path), AS_OF, RANKING_PERIOD)
    pq.write_table(make_arrow_table("sprzedaz", []), tmp_path / "sprzedaz.parquet")

    assert run_all(store, str(tmp_path), AS_OF, RANKING_PERIOD) == [
        "monthly_report",
        "top_sellers",
    ]
    assert store.read(Table("top_sellers")).isEmpty()


def test_run_all_uses_loaded_pack_and_merged_sales(store, tiny_data, cli):
    cli("monthly-report", tiny_data, store.root, "--as-of", AS_OF)
    cli("load-pack", tiny_data, store.root, "--delivery", "monday")
    cli("merge-sales", tiny_data, store.root)
    cli("run-all", tiny_data, store.root, "--as-of", AS_OF)
    cli("refresh-report", tiny_data, store.root, "--as-of", AS_OF)

    report_df = (
        reopen_store(store)
        .read(Table("monthly_report"))
        .drop("first_name", "last_name")
    )
    assert_rows_equal(
        report_df, query_rows(tiny_data, SQL_DEFINITIONS["monthly_report_refresh"])
    )
    [(last_pack,)] = query_rows(tiny_data, "SELECT max(id_pack) FROM fact_history")
    assert reopen_store(store).progress("compare_diff") == [last_pack, last_pack + 1]


def test_sql_command_reads_committed_changes_before_and_after_compaction(
    spark, store, tiny_data, tmp_path, cli, capsys
):
    def run_sql_command(output_name, statement, *data_dirs):
        options = (
            "--store",
            store.root,
            "--as-of",
            AS_OF,
            "--to",
            tmp_path / output_name,
        )
        cli("sql", statement, *data_dirs, *options)
        return spark.read.parquet(str(tmp_path / output_name))

    cli("merge-sales", tiny_data, store.root)
    report_sql = "SELECT * EXCEPT (first_name, last_name) FROM monthly_sales_report"
    expected_report = query_rows(tiny_data, SQL_DEFINITIONS["monthly_report_refresh"])
    assert_rows_equal(run_sql_command("merged", report_sql, tiny_data), expected_report)

    cli("compact", store.root)
    assert f"{store.root}/sales_changes/write=" in capsys.readouterr().out
    assert_rows_equal(
        run_sql_command("compacted", report_sql, tiny_data), expected_report
    )
    expected_sales = query_rows(tiny_data, SQL_DEFINITIONS["sales_feed_merge"])
    assert_rows_equal(run_sql_command("stored", "SELECT * FROM sales"), expected_sales)


def test_admission_stream_generates_missing_tokens(
    spark, store, tiny_data, tmp_path, cli
):
    requests_df = read_table(spark, tiny_data, "res_request").withColumn("idr", lit(""))
    LandingZone(spark, str(tmp_path / "web"), "res_request").deliver(requests_df)
    cli("stream-admission", tiny_data, store.root, tmp_path / "web", "--issue-tokens")
    tickets_df = reopen_store(store).read(Table("tickets"))
    assert tickets_df.count() == tickets_df.select("idr").dropna().distinct().count()


def test_schema_mismatch_fails_run_before_any_write(store, tiny_data, tmp_path):
    for name in set(INPUTS) - {"res_config", "regiony"}:
        shutil.copyfile(f"{tiny_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    pq.write_table(make_arrow_table("id STRING", []), tmp_path / "regiony.parquet")

    with pytest.raises(SchemaMismatchError) as exc_info:
        run_all(store, str(tmp_path), AS_OF, RANKING_PERIOD)
    assert str(exc_info.value).split("; ") == [
        "res_config is missing",
        "regiony.id is string, expected bigint",
        "regiony.nazwa is missing, expected string",
    ]
    assert not Path(store.root).exists()


def test_compare_command_uses_newly_loaded_pack(store, tiny_data, cli):
    cli("load-pack", tiny_data, store.root, "--delivery", "monday")
    cli("compare", tiny_data, store.root, "--diff")
    [(last_pack,)] = query_rows(tiny_data, "SELECT max(id_pack) FROM fact_history")
    assert reopen_store(store).progress("compare_diff") == [last_pack, last_pack + 1]


def test_exported_report_includes_merged_changes(
    spark, store, tiny_data, tmp_path, cli
):
    cli("monthly-report", tiny_data, store.root, "--as-of", "2025-09-01")
    cli("merge-sales", tiny_data, store.root)
    cli("refresh-report", tiny_data, store.root, "--as-of", AS_OF)
    cli("export", store.root, "monthly_report", "--to", tmp_path / "report")
    exported_df = spark.read.parquet(str(tmp_path / "report")).drop(
        "first_name", "last_name"
    )
    assert_rows_equal(
        exported_df, query_rows(tiny_data, SQL_DEFINITIONS["monthly_report_refresh"])
    )


def test_query_command_prints_result(tiny_data, cli, capsys):
    cli("query", "recent_attempts", tiny_data)
    assert "attempt_id" in capsys.readouterr().out


def test_commands_read_partitioned_input_tables(spark, store, tiny_data, tmp_path, cli):
    for name, partition_column in (
        ("fact_history", "id_pack"),
        ("res_request", "batch_no"),
    ):
        df = read_table(spark, tiny_data, name)
        df.write.partitionBy(partition_column).parquet(
            str(tmp_path / f"{name}.parquet")
        )
    cli("compare", tmp_path, store.root)
    cli("stream-request-rates", tmp_path, store.root)

    store = reopen_store(store)
    status_df, rates_df = (
        store.read(Table(name)) for name in ("compare_status", "request_rates")
    )
    assert_rows_equal(
        status_df, query_rows(tiny_data, SQL_DEFINITIONS["snapshot_publish"])
    )
    expected_total = query_rows(
        tiny_data, "SELECT count(DISTINCT request_seq) FROM res_request"
    )
    assert_rows_equal(rates_df.selectExpr("sum(requests)"), expected_total)


def test_remaining_commands_populate_their_output_tables(
    spark, tiny_data, tmp_path, cli
):
    packs_dir, web_dir, phone_dir = (
        str(tmp_path / name) for name in ("packs", "web", "phone")
    )
    for landing_dir, name in ((packs_dir, "fact_history"), (web_dir, "res_request")):
        LandingZone(spark, landing_dir, name).deliver(
            read_table(spark, tiny_data, name)
        )
    # Each entry is (output table, command, input path, *extra arguments).
    commands = [
        ("fact_current", "track-history", tiny_data),
        ("tickets", "decide", tiny_data),
        ("tickets_changes", "issue-tickets", tiny_data),
        ("counters", "reset-pool", tiny_data, 1),
        ("counters", "repair-counters", tiny_data),
        ("sales", "load-sales", tiny_data),
        ("employees", "upsert-staff", tiny_data),
        (
            "top_sellers",
            "top-sellers",
            tiny_data,
            "--period",
            "2024-01-01",
            "2025-01-01",
        ),
        ("pack_changes", "stream-packs", packs_dir),
        ("tickets", "stream-admission", tiny_data, web_dir),
        ("tickets", "stream-admission", tiny_data, web_dir, phone_dir),
        ("retry_sessions", "stream-retry-sessions", tiny_data, "--gap", 60),
        ("monthly_sales", "stream-monthly-sales", tiny_data),
        ("applied_changes", "stream-sales-changes", tiny_data),
    ]

    def run_and_check_output(index: int) -> bool:
        table, command, source, *options = commands[index]
        store_root = str(tmp_path / f"store{index}")
        cli(command, source, store_root, *options)
        return not Store(spark, store_root).read(Table(table)).isEmpty()

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(pool.map(run_and_check_output, range(len(commands)))) == [
            True
        ] * len(commands)
