"""Resumable pipeline that runs the comparison, reservation and both report jobs."""

import logging
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.times import Period
from tallyhouse.jobs import box_office, reports, snapshots
from tallyhouse.jobs.inputs import Inputs
from tallyhouse.operators.sales.model import (
    normalize_employees,
    normalize_regions,
    normalize_sales,
)
from tallyhouse.operators.snapshots.packs import get_latest_pack_ids
from tallyhouse.sources.store import Store

# Input tables for each job, with jobs listed in execution order.
_JOB_INPUTS = {
    "comparison": ("fact_history",),
    "reservations": ("res_config", "res_reservation", "res_attempt", "res_request"),
    "monthly_report": ("sprzedaz", "pracownicy"),
    "top_sellers": ("sprzedaz", "pracownicy", "regiony"),
}
INPUTS = tuple(dict.fromkeys(name for names in _JOB_INPUTS.values() for name in names))
OUTPUTS = (
    snapshots.STATUS,
    snapshots.DIFF,
    box_office.TICKETS,
    box_office.POOLS,
    box_office.ATTEMPTS,
    reports.MONTHLY_REPORT,
    reports.TOP_SELLERS,
)

_UNFINISHED_RUN_DATE_KEY = "date of the unfinished run"

_log = logging.getLogger(__name__)


def run_all(
    store: Store, data_dir: str, as_of: date | None, period: Period
) -> list[str]:
    """Run the jobs that are not up to date, in order, and return their names.

    Jobs read the stored version of a table if one exists. A job is up to date if it completed with
    the same date, period and input versions, so corrected input triggers a rerun. Without
    ``as_of``, an interrupted run always resumes with its original date, and a new run uses today's
    date. Inputs are validated before anything is written.
    """
    inputs = Inputs(store.spark, data_dir, store)
    inputs.check(*INPUTS)
    as_of = as_of or date.fromisoformat(
        store.progress(_UNFINISHED_RUN_DATE_KEY) or date.today().isoformat()
    )
    versions = {name: inputs.version(name) for name in INPUTS}
    store.commit([], {_UNFINISHED_RUN_DATE_KEY: as_of.isoformat()})

    completed_jobs = []
    for name, job in _build_jobs(store, inputs, as_of, period).items():
        progress_key = f"finished {name}"
        fingerprint = [
            f"{as_of} {period.start} {period.end}",
            *(versions[table] for table in _JOB_INPUTS[name]),
        ]
        if store.progress(progress_key) == fingerprint:
            _log.info("Skipping %s, which is up to date", name)
            continue
        _log.info("Running %s", name)
        # A failure before the progress commit reruns the job. All four jobs are idempotent.
        job()
        store.commit([], {progress_key: fingerprint})
        completed_jobs.append(name)
    store.commit([], {_UNFINISHED_RUN_DATE_KEY: None})
    return completed_jobs


def count_output_rows(store: Store) -> DataFrame:
    """Return ``output_name, row_count`` for each output table of a completed run."""
    counts = (
        store.read(table).selectExpr(
            f"'{table.name}' AS output_name", "count(*) AS row_count"
        )
        for table in OUTPUTS
    )
    return reduce(DataFrame.union, counts)


def _build_jobs(
    store: Store, inputs: Inputs, as_of: date, period: Period
) -> dict[str, Callable[[], None]]:
    def run_comparison() -> None:
        history = inputs.read("fact_history")
        snapshots.publish_comparison(
            store, history, *get_latest_pack_ids(history), build_diff=True
        )

    def run_reservations() -> None:
        *initial_state, requests = map(inputs.read, _JOB_INPUTS["reservations"])
        box_office.initialize_reservations(store, *initial_state)
        box_office.decide_requests(store, requests)

    def run_monthly_report() -> None:
        sales = normalize_sales(inputs.sales(Period.months_before(as_of)))
        reports.store_monthly_report(
            store, sales, normalize_employees(inputs.read("pracownicy")), as_of
        )

    def run_top_sellers() -> None:
        dimensions = normalize_employees(inputs.read("pracownicy")), normalize_regions(
            inputs.read("regiony")
        )
        reports.store_top_sellers(
            store, normalize_sales(inputs.sales(period)), *dimensions, period
        )

    return dict(
        zip(
            _JOB_INPUTS,
            (run_comparison, run_reservations, run_monthly_report, run_top_sellers),
        )
    )
