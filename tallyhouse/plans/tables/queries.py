"""Queries that cast and validate incoming tables, partition sales by month, and run all jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from tallyhouse.functions.times import month_label
from tallyhouse.jobs.run_all import count_output_rows, run_all
from tallyhouse.jobs.sales_tables import SALES
from tallyhouse.operators import conform, constraints
from tallyhouse.operators.constraints import ForeignKey, TableConstraints
from tallyhouse.operators.sales.changes import validate_changes
from tallyhouse.operators.sales.staff import validate_staff
from tallyhouse.operators.screening import count_rejections
from tallyhouse.operators.snapshots.delivery import validate_delivery
from tallyhouse.plans.dates import AS_OF, RANKING_PERIOD
from tallyhouse.sources.schemas import (
    FACT_DDL,
    FACT_TEXT_LENGTH,
    NAME_LENGTH,
    PESEL_LENGTH,
    TOKEN_LENGTH,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, read_tables

_INCOMING_CONSTRAINTS = {
    "fact_feed": TableConstraints(
        not_null=["id_fact"],
        unique=[["id_fact"]],
        max_length={"col_v1": FACT_TEXT_LENGTH},
    ),
    "pracownicy_feed": TableConstraints(
        not_null=["id"],
        unique=[["id"]],
        max_length={"imie": NAME_LENGTH, "nazwisko": NAME_LENGTH},
        foreign_keys=[ForeignKey(["reg_id"], "regiony", ["id"])],
    ),
    "sprzedaz_feed": TableConstraints(
        not_null=["id"], foreign_keys=[ForeignKey(["prac_id"], "pracownicy", ["id"])]
    ),
    "res_request": TableConstraints(
        unique=[["request_seq"]],
        max_length={"pesel": PESEL_LENGTH, "idr": TOKEN_LENGTH},
        foreign_keys=[ForeignKey(["pool_id"], "res_config", ["pool_id"])],
    ),
}

_ORDER_CONSTRAINTS = {
    "lineitem": TableConstraints(
        not_null=["l_linenumber"],
        unique=[["l_orderkey", "l_linenumber"]],
        foreign_keys=[ForeignKey(["l_orderkey"], "orders", ["o_orderkey"])],
    ),
    "orders": TableConstraints(
        not_null=["o_custkey"],
        foreign_keys=[ForeignKey(["o_custkey"], "customer", ["c_custkey"])],
    ),
}


def _find_violations(
    spark: SparkSession, data_dir: str, rules: dict[str, TableConstraints]
) -> DataFrame:
    parent_tables = {
        fk.parent for table_rules in rules.values() for fk in table_rules.foreign_keys
    }
    tables = {
        name: read_table(spark, data_dir, name) for name in {*rules, *parent_tables}
    }
    return constraints.constraint_violations(tables, rules)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null, unique, length and foreign key violations in the incoming tables."""
    return _find_violations(spark, data_dir, _INCOMING_CONSTRAINTS)


def orders_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations in the order schema, which has a composite key and large parent tables."""
    return _find_violations(spark, data_dir, _ORDER_CONSTRAINTS)


def quarantine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load would reject, by pending feed and reason."""
    facts, staff, regions, changes, employees = read_tables(
        spark,
        data_dir,
        "fact_feed",
        "pracownicy_feed",
        "regiony",
        "sprzedaz_feed",
        "pracownicy",
    )
    return count_rejections(
        {
            "fact_feed": validate_delivery(facts),
            "pracownicy_feed": validate_staff(staff, regions),
            "sprzedaz_feed": validate_changes(
                changes.dropDuplicates(["change_seq"]), employees
            ),
        }
    )


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw fact feed to its schema, adding the load time and a per-row cast error count."""
    typed_feed = conform.conform_table(
        read_table(spark, data_dir, "fact_feed"),
        f"line_no BIGINT, {FACT_DDL}, loaded_at TIMESTAMP_NTZ",
        defaults={"loaded_at": AS_OF},
    )
    return typed_feed.withColumn("bad_values", size(conform.BAD_COLUMNS)).drop(
        conform.BAD_COLUMNS
    )


def store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales partitioned by month and return the row count and total for each month.

    Writes past years, appends the current year, then overwrites the February 2024 partition,
    excluding its sales with a null amount.
    """
    sales = read_table(spark, data_dir, "sprzedaz")
    store = Store.scratch(spark)
    current_year_filter = f"dt >= TIMESTAMP_NTZ '{date(AS_OF.year, 1, 1)}'"
    store.commit(
        [SALES.replace(sales.filter(f"dt IS NULL OR NOT {current_year_filter}"))]
    )
    store.commit([SALES.append(sales.filter(current_year_filter))])
    reloaded_sales = sales.filter(
        f"{RANKING_PERIOD.contains('dt')} AND wartosc IS NOT NULL"
    )
    store.commit(
        [SALES.replace_partitions([f"{RANKING_PERIOD.start:%Y-%m}"], reloaded_sales)]
    )

    sales_by_month = store.read(SALES).groupBy(
        expr(f"{month_label('dt')} AS year_month")
    )
    return sales_by_month.agg(
        expr("count(*) AS row_count"), expr("sum(wartosc) AS total_amount")
    )


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison, reservation and both report jobs; return each output's row count."""
    store = Store.scratch(spark)
    run_all(store, data_dir, AS_OF, RANKING_PERIOD)
    return count_output_rows(store)
