"""Region, employee and sales table definitions, and the jobs that load and update them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.times import Period, add_months, month_label
from tallyhouse.jobs.reports import mark_outdated
from tallyhouse.operators.sales.changes import (
    IS_UPSERT,
    get_latest_changes,
    validate_changes,
    validate_sales,
    get_affected_report_keys,
)
from tallyhouse.operators.sales.staff import merge_staff, validate_staff
from tallyhouse.sources.scratch import (
    checkpoint_dataframe,
    clearing_scratch,
    materialize_to_parquet,
)
from tallyhouse.sources.store import Progress, Store, Table

REGIONS = Table("regions")
EMPLOYEES = Table("employees")
SALES = Table(
    "sales", partition="year_month", derived_as=month_label("dt"), keys=("id",)
)
APPLIED_CHANGES = Table("applied_changes")

STAFF_QUARANTINE = Table("staff_quarantine")
SALES_QUARANTINE = Table("sales_quarantine")
CHANGE_QUARANTINE = Table("change_quarantine")


def load_sales_tables(
    store: Store, regions: DataFrame, staff_export: DataFrame, sales: DataFrame
) -> None:
    """Atomically overwrite the three tables. Every input row is either loaded or quarantined."""
    employees, rejected_staff = validate_staff(staff_export, regions)
    employees = checkpoint_dataframe(employees)
    valid_sales, rejected_sales = validate_sales(sales, employees)
    writes = [
        REGIONS.replace(regions),
        EMPLOYEES.replace(employees),
        SALES.replace(valid_sales),
        STAFF_QUARANTINE.replace(rejected_staff),
        SALES_QUARANTINE.replace(rejected_sales),
        *store.emptying(APPLIED_CHANGES),
        *mark_outdated(store),
    ]
    store.commit(writes)


def upsert_staff(
    store: Store, staff_export: DataFrame, regions: DataFrame
) -> DataFrame:
    """Upsert a staff export into the employees table and return its rows with their ``action``."""
    accepted, rejected = validate_staff(staff_export, regions)
    merged = checkpoint_dataframe(merge_staff(store.read(EMPLOYEES), accepted))
    store.commit(
        [EMPLOYEES.replace(merged.drop("action")), STAFF_QUARANTINE.replace(rejected)]
    )
    return merged


@clearing_scratch()
def merge_sales_changes(
    store: Store,
    change_feed: DataFrame,
    employees: DataFrame,
    progress: Progress | None = None,
) -> None:
    """Apply a CDC feed of upserts and deletes to the sales table, and quarantine invalid changes.

    Applied changes are tracked, including deletes, so a late-arriving older change cannot overwrite
    a newer one or restore a deleted sale, and replaying a feed is idempotent. ``progress`` is
    committed atomically with the tables. The latest change for each sale is appended regardless of
    the sale's partition, and compaction later moves it into the correct monthly partition.
    """
    valid, invalid = validate_changes(change_feed, employees)
    latest = materialize_to_parquet(get_latest_changes(valid))
    if store.has(APPLIED_CHANGES):
        applied_seqs = _get_latest_change_seqs(
            store.read(APPLIED_CHANGES).join(latest, "id", "left_semi")
        )
        is_newer = "last_change_seq IS NULL OR change_seq > last_change_seq"
        latest = materialize_to_parquet(
            latest.join(applied_seqs, "id", "left").filter(is_newer)
        )

    invalid = invalid.dropDuplicates(["change_seq"])
    if store.has(CHANGE_QUARANTINE):
        invalid = invalid.join(store.read(CHANGE_QUARANTINE), "change_seq", "left_anti")

    writes = [
        store.amend(SALES, latest, deleted=f"NOT {IS_UPSERT}"),
        APPLIED_CHANGES.append(latest.select("id", "change_seq")),
        CHANGE_QUARANTINE.append(invalid),
        *mark_outdated(
            store, get_affected_report_keys(store.read(SALES, keys=latest), latest)
        ),
    ]
    store.commit(writes, progress)


def read_sales_for_period(store: Store, period: Period) -> DataFrame:
    """Read sales for the months that overlap ``period``, pruning all other partitions."""
    ends_mid_month = period.end != add_months(period.end, 0)
    months = Period(period.start, add_months(period.end, ends_mid_month)).months()
    return store.read(SALES, [month.isoformat()[:7] for month in months])


def read_sales_with_last_change(store: Store) -> DataFrame:
    """Read sales with ``last_change_seq``, which is null for sales that were never changed."""
    sales = store.read(SALES)
    if not store.has(APPLIED_CHANGES):
        return sales.selectExpr("*", "bigint(NULL) AS last_change_seq")
    return sales.join(
        _get_latest_change_seqs(store.read(APPLIED_CHANGES)), "id", "left"
    )


def build_employee_overview(store: Store) -> DataFrame:
    """Return every employee with their region, all-time sale count and total sales amount."""
    sales_by_employee = store.read(SALES).groupBy(col("prac_id").alias("id"))
    totals = sales_by_employee.agg(
        expr("count(*) AS sales"), expr("sum(wartosc) AS total")
    )
    regions = store.read(REGIONS).withColumnRenamed("id", "reg_id")
    return (
        store.read(EMPLOYEES)
        .join(totals, "id", "left")
        .join(regions, "reg_id", "left")
        .selectExpr(
            "id AS employee_id",
            "imie AS first_name",
            "nazwisko AS last_name",
            "reg_id AS region_id",
            "nazwa AS region_name",
            "coalesce(sales, 0) AS sale_count",
            "coalesce(total, 0) AS total_amount",
        )
    )


def _get_latest_change_seqs(applied_changes: DataFrame) -> DataFrame:
    return applied_changes.groupBy("id").agg(expr("max(change_seq) AS last_change_seq"))
