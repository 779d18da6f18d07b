from datetime import date, datetime

import pytest

from tallyhouse.functions.times import Period
from tallyhouse.jobs import reports, sales_tables
from tallyhouse.jobs.reports import MONTHLY_REPORT
from tallyhouse.operators.sales.model import normalize_sales
from tallyhouse.operators.sales.monthly import monthly_sales_report
from tallyhouse.streaming import sales as streams
from tallyhouse.streaming.landing import LandingZone
from tests.sales.samples import (
    EMPLOYEES,
    FEBRUARY,
    REGIONS,
    SALES,
    make_sales_dfs,
    make_sale_rows,
)
from tests.support import (
    assert_rows_equal,
    failing_commit,
    drop_last_checkpoint_commit,
    make_df,
    reopen_store,
)

DAY = datetime(2024, 5, 1)
OUT_OF_RANGE_SALE_ID = 10**9

# Synthetic employee export with deliberate data quality errors.
EMPLOYEE_EXPORT_ROWS = [
    (1, 1, "Jan", "Kowalski", 1),
    (2, 2, "Anna", "", None),
    (3, 2, "Anna", "Nowak", 1),
    (4, 3, "C" * 51, None, 2),
    (5, 4, "Kasia", "Zielińska", 99),
    (6, None, "No", "Body", 1),
    (7, 6, "Ewa", "Lis", 3),
]
REJECTED_LINES = [
    (3, "duplicate_key"),
    (4, "name_too_long"),
    (5, "unknown_region"),
    (6, "missing_id"),
]


def upsert(seq, sale_id, amount, employee=1, sold_at=DAY):
    return seq, "upsert", sale_id, sold_at, employee, amount, 1


def delete(seq, sale_id):
    return seq, "delete", sale_id, None, None, None, 1


def test_load_stores_or_quarantines_every_row_and_is_idempotent(spark, store):
    sales = make_sale_rows([*SALES, (None, None, None)])
    inputs = make_df(spark, "regiony", REGIONS), make_df(
        spark, "pracownicy_feed", EMPLOYEE_EXPORT_ROWS
    )
    for _ in range(2):
        sales_tables.load_sales_tables(
            store, *inputs, make_df(spark, "sprzedaz", sales)
        )

    assert_rows_equal(
        store.read(sales_tables.EMPLOYEES),
        [
            EMPLOYEE_EXPORT_ROWS[0][1:],
            (2, "Anna", None, None),
            EMPLOYEE_EXPORT_ROWS[6][1:],
        ],
    )
    assert_rows_equal(
        store.read(sales_tables.STAFF_QUARANTINE).select("line_no", "reason"),
        REJECTED_LINES,
    )
    assert_rows_equal(
        store.read(sales_tables.SALES),
        [sale for sale in sales if sale[2] in (1, 2, None)],
    )
    assert_rows_equal(
        store.read(sales_tables.SALES_QUARANTINE),
        [(*sale, "unknown_employee") for sale in sales if sale[2] in (3, 4, 5)],
    )


def test_staff_upsert_keeps_absent_employees_and_is_idempotent(spark, store):
    store.seed({sales_tables.EMPLOYEES: make_df(spark, "pracownicy", EMPLOYEES)})
    inputs = make_df(spark, "pracownicy_feed", EMPLOYEE_EXPORT_ROWS), make_df(
        spark, "regiony", REGIONS
    )
    first_result, second_result = (
        sales_tables.upsert_staff(store, *inputs) for _ in range(2)
    )

    expected_actions = [
        "unchanged",
        "updated",
        "absent",
        "absent",
        "absent",
        "inserted",
    ]
    assert_rows_equal(
        first_result.select("id", "action"), enumerate(expected_actions, 1)
    )
    assert_rows_equal(
        second_result.select("action").distinct(), [("unchanged",), ("absent",)]
    )
    assert_rows_equal(store.read(sales_tables.EMPLOYEES), first_result.drop("action"))
    assert_rows_equal(
        store.read(sales_tables.STAFF_QUARANTINE).select("line_no", "reason"),
        REJECTED_LINES,
    )


def test_merge_is_atomic_idempotent_and_preserves_existing_files(spark, store):
    initial_rows = [
        (1, DAY, 1, 10),
        (2, DAY, 1, 20),
        (OUT_OF_RANGE_SALE_ID, DAY, 1, 30),
    ]
    store.seed({sales_tables.SALES: make_df(spark, "sprzedaz", initial_rows)})
    files_before = set(store.read(sales_tables.SALES).inputFiles())
    changes = [
        upsert(2, 1, 12),
        upsert(1, 1, 11),
        upsert(3, 1, 13, employee=99),
        delete(4, 2),
        delete(5, None),
    ]
    inputs = make_df(spark, "sprzedaz_feed", changes * 2), make_df(
        spark, "pracownicy", EMPLOYEES
    )

    with failing_commit():
        sales_tables.merge_sales_changes(store, *inputs)
    assert_rows_equal(reopen_store(store).read(sales_tables.SALES), initial_rows)

    for _ in range(2):
        sales_tables.merge_sales_changes(store, *inputs)
    assert_rows_equal(
        store.read(sales_tables.SALES), [(1, DAY, 1, 12), initial_rows[2]]
    )
    assert files_before < set(store.read(sales_tables.SALES).inputFiles())
    quarantined = store.read(sales_tables.CHANGE_QUARANTINE).select(
        "change_seq", "reason"
    )
    assert_rows_equal(quarantined, [(3, "unknown_employee"), (5, "missing_id")])


def test_streaming_merge_ignores_stale_out_of_order_changes(spark, store, tmp_path):
    store.seed(
        {
            sales_tables.SALES: make_df(
                spark, "sprzedaz", [(sale_id, DAY, 1, 0) for sale_id in range(1, 5)]
            )
        }
    )
    employees = make_df(spark, "pracownicy", EMPLOYEES)
    landing = LandingZone(spark, str(tmp_path / "landing"), "sprzedaz_feed")
    for changes in (
        [upsert(10, 1, 10), delete(11, 2), delete(12, 3)],
        [upsert(1, 1, 1), upsert(2, 2, 2), upsert(13, 3, 13)],
    ):
        landing.deliver(make_df(spark, "sprzedaz_feed", changes))
        streams.start_sales_merge(
            reopen_store(store), landing.stream(), employees
        ).awaitTermination()
        drop_last_checkpoint_commit(store, "sales_merge")

    merged = sales_tables.read_sales_with_last_change(reopen_store(store))
    assert_rows_equal(
        merged.drop("dt", "prac_id"), [(1, 10, 10), (3, 13, 13), (4, 0, None)]
    )


def test_incremental_refresh_matches_rebuild_and_rewrites_only_changed_partitions(
    spark, store
):
    raw_sales = make_df(spark, "sprzedaz", make_sale_rows(SALES))
    raw_employees = make_df(spark, "pracownicy", EMPLOYEES)
    _, employees, _ = make_sales_dfs(spark)
    as_of = date(2024, 7, 1)

    def refresh_and_get_written_months(current_employees) -> set[str]:
        sales = normalize_sales(store.read(sales_tables.SALES))
        files_before = set(store.read(MONTHLY_REPORT).inputFiles())
        reports.refresh_monthly_report(store, sales, current_employees, as_of)
        assert_rows_equal(
            store.read(MONTHLY_REPORT),
            monthly_sales_report(sales, current_employees, as_of),
        )
        new_files = set(store.read(MONTHLY_REPORT).inputFiles()) - files_before
        return {path.split("year_month=")[1][:7] for path in new_files}

    store.seed({sales_tables.SALES: raw_sales})
    reports.store_monthly_report(
        store, normalize_sales(raw_sales), employees, date(2024, 6, 1)
    )
    sale_moved_to_may = make_df(spark, "sprzedaz_feed", [upsert(1, 4, 700, employee=2)])
    sales_tables.merge_sales_changes(store, sale_moved_to_may, raw_employees)
    assert refresh_and_get_written_months(employees) == {
        "2024-02",
        "2024-05",
        "2024-06",
    }
    assert refresh_and_get_written_months(employees) == set()

    updated_employee_rows = [
        (1, "Jan", "Mazur", 1),
        *EMPLOYEES[1:4],
        (6, "Ewa", "Lis", 3),
    ]
    _, employees, _ = make_sales_dfs(spark, employees=updated_employee_rows)
    assert len(refresh_and_get_written_months(employees)) == 12

    employee_export = raw_employees.selectExpr("id AS line_no", "*")
    sales_tables.load_sales_tables(
        store, make_df(spark, "regiony", REGIONS), employee_export, raw_sales
    )
    assert refresh_and_get_written_months(employees) == {"2024-02", "2024-05"}


def test_sales_streams_handle_late_sales_and_refunds(spark, store, tmp_path):
    _, employees, regions = make_sales_dfs(spark)
    landing = LandingZone(spark, str(tmp_path / "landing"), "sprzedaz")

    def process_batch(*sales):
        landing.deliver(make_df(spark, "sprzedaz", make_sale_rows(sales)))
        stream = normalize_sales(landing.stream())
        streams.start_monthly_sales(
            reopen_store(store), stream, employees
        ).awaitTermination()
        streams.start_top_sellers(
            reopen_store(store), stream, employees, regions, FEBRUARY
        ).awaitTermination()
        return reopen_store(store)

    updated_store = process_batch(
        (1, "2024-02-05", 500),
        (2, "2024-02-06", 300),
        (1, "2024-03-01", None),
        (99, "2024-02-01", 1),
    )
    assert_rows_equal(updated_store.read(streams.LEADERS), [(1, 1, 500)])
    for query_name in ("monthly_sales", "top_sellers"):
        drop_last_checkpoint_commit(store, query_name)

    updated_store = process_batch((1, "2024-02-01", -400), (2, None, 1))
    assert_rows_equal(updated_store.read(streams.LEADERS), [(1, 2, 300)])
    assert_rows_equal(
        updated_store.read(streams.MONTHLY_SALES),
        [
            (1, "2024-02", 2, 100, 50, 500),
            (2, "2024-02", 1, 300, 300, 300),
            (1, "2024-03", 1, 0, None, 0),
        ],
    )


def test_top_sellers_stream_processes_new_batches_and_rejects_period_change(
    spark, store, tmp_path
):
    _, employees, regions = make_sales_dfs(spark)
    landing = LandingZone(spark, str(tmp_path / "landing"), "sprzedaz")
    inputs = store, normalize_sales(landing.stream()), employees, regions

    query = streams.start_top_sellers(*inputs, FEBRUARY, every="100 milliseconds")
    try:
        for employee_id, amount in ((1, 10), (2, 20)):
            sale = employee_id, "2024-02-05", amount
            landing.deliver(make_df(spark, "sprzedaz", make_sale_rows([sale])))
            query.processAllAvailable()
            assert_rows_equal(
                reopen_store(store).read(streams.LEADERS), [(1, employee_id, amount)]
            )
    finally:
        query.stop()

    with pytest.raises(ValueError, match="needs a new store"):
        streams.start_top_sellers(*inputs, Period(date(2024, 3, 1), date(2024, 4, 1)))
