"""Named queries that process pending requests and analyse the audit log and request traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import month_label
from tallyhouse.jobs import box_office
from tallyhouse.operators.reservations import (
    admission,
    audit,
    callers,
    demand,
    exclusive,
    propensity,
    reconciliation,
    replay,
    rules,
    state,
)
from tallyhouse.plans.dates import LAST_FULL_MONTH
from tallyhouse.sources.compaction import compact
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import empty_table, read_table, read_tables, stream_table
from tallyhouse.streaming import traffic
from tallyhouse.streaming.admission import start_admission, start_concurrent_admission
from tallyhouse.streaming.landing import LandingZone, split_backfill_batches

_STATE_TABLES = ("res_config", "res_reservation")
_OUTCOME_COLUMNS = ("request_seq", "pool_id", "op", "pesel", "status", "idr")
_NUM_CHANNELS = 3
_SOURCE_FILTERS = ("source = 'web'", "source = 'app'", "source NOT IN ('web', 'app')")


def _init_reservation_store(
    spark: SparkSession, data_dir: str, *, with_log: bool = False
) -> Store:
    store = Store.scratch(spark)
    table_names = (*_STATE_TABLES, "res_attempt") if with_log else _STATE_TABLES
    box_office.initialize_reservations(
        store, *read_tables(spark, data_dir, *table_names)
    )
    return store


def _reset_first_pool(store: Store) -> None:
    first_pool_id = store.read(box_office.POOLS).selectExpr("min(pool_id)").first()[0]
    if first_pool_id is not None:
        box_office.reset_pool(store, first_pool_id)


def _run_channel_streams(
    spark: SparkSession, data_dir: str, table_name: str, channel_filters: Sequence[str]
) -> DataFrame:
    """Run concurrent admission with one input stream per filter, restarting halfway through."""
    store = _init_reservation_store(spark, data_dir)
    landing_zones = [
        LandingZone(spark, f"{store.root}/channel{i}", table_name)
        for i in range(len(channel_filters))
    ]
    for batches_df in split_backfill_batches(
        read_table(spark, data_dir, table_name), "batch_no"
    ):
        for landing_zone, channel_filter in zip(landing_zones, channel_filters):
            landing_zone.deliver(batches_df.filter(channel_filter))
        streams = [landing_zone.stream() for landing_zone in landing_zones]
        start_concurrent_admission(store, streams).awaitTermination()
    return box_office.read_request_decisions(store).select(
        *_OUTCOME_COLUMNS, "attempt_id"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests, flagging those whose personal identifier is not eleven digits."""
    flagged_df = rules.validate_requests(read_table(spark, data_dir, "res_request"))
    return flagged_df.select("request_seq", "pool_id", "op", "pesel", "is_malformed")


def admit_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit reservation requests first come, first served, up to each pool's capacity."""
    outcomes_df = admission.admit_reservations(
        *read_tables(spark, data_dir, "res_request", *_STATE_TABLES)
    )
    return outcomes_df.select("request_seq", "pool_id", "pesel", "status", "idr")


def admit_single_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all reservation requests against a single empty pool with the first pool's capacity."""
    requests_df, pools_df = read_tables(spark, data_dir, "res_request", "res_config")
    capacity = pools_df.selectExpr(
        "coalesce(min_by(max_reservations, pool_id), 0)"
    ).first()[0]
    outcomes_df = admission.admit_single_pool(requests_df, capacity)
    return outcomes_df.select("request_seq", "pesel", "status", "idr")


def admit_one_ticket_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit reservation requests with a limit of one ticket per person across all pools."""
    input_dfs = read_tables(spark, data_dir, "res_request", *_STATE_TABLES)
    outcomes_df = exclusive.admit_one_ticket_overall(*input_dfs)
    return outcomes_df.select("request_seq", "pool_id", "pesel", "status")


def cancel_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cancellations to the stored tickets and counters, and return their outcomes."""
    store = _init_reservation_store(spark, data_dir)
    box_office.apply_cancels(store, read_table(spark, data_dir, "res_request"))
    outcomes_df = box_office.read_request_decisions(store)
    return outcomes_df.select("request_seq", "pool_id", "pesel", "idr", "status")


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests, persist the tickets, counters and audit log, and return the outcomes."""
    store = _init_reservation_store(spark, data_dir, with_log=True)
    box_office.decide_requests(store, read_table(spark, data_dir, "res_request"))
    return box_office.read_request_decisions(store).select(*_OUTCOME_COLUMNS)


def attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests and return the numbered rows appended to the stored audit log."""
    store = _init_reservation_store(spark, data_dir, with_log=True)
    box_office.decide_requests(store, read_table(spark, data_dir, "res_request"))
    return box_office.read_request_decisions(store).select(
        "attempt_id",
        "request_seq",
        "pool_id",
        "pesel",
        "status",
        "idr",
        "attempt_at",
        "error_msg",
    )


def replay_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process one batch per run against stored state, and return activity per batch and pool."""
    store = _init_reservation_store(spark, data_dir)
    box_office.decide_deliveries(store, read_table(spark, data_dir, "res_request"))
    outcomes_df = box_office.read_request_decisions(store)
    return state.summarize_pool_activity(
        outcomes_df, ["batch_no", "pool_id"], turn="attempt_id"
    )


def admission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request batches, restarting halfway through, and return every logged outcome."""
    store = _init_reservation_store(spark, data_dir)
    landing_zone = LandingZone(spark, f"{store.root}/landing", "res_request")
    for batches_df in split_backfill_batches(
        read_table(spark, data_dir, "res_request"), "batch_no"
    ):
        landing_zone.deliver(batches_df)
        start_admission(store, landing_zone.stream()).awaitTermination()
    return box_office.read_request_decisions(store).select(
        *_OUTCOME_COLUMNS, "batch_no"
    )


def concurrent_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-partition the requests into three independent streams and process them concurrently.

    Requests from the same person can race on different streams. ``attempt_id`` gives the order in
    which they were processed.
    """
    channel_filters = [
        f"pmod(hash(request_seq), {_NUM_CHANNELS}) = {bucket}"
        for bucket in range(_NUM_CHANNELS)
    ]
    return _run_channel_streams(spark, data_dir, "res_request", channel_filters)


def admission_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process web, app and kiosk calls concurrently, with one stream per source."""
    return _run_channel_streams(spark, data_dir, "res_call", _SOURCE_FILTERS)


def issue_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue tickets for requests without tokens, cancel using the stored tokens, and return the log."""
    store = _init_reservation_store(spark, data_dir)
    requests_df = read_table(spark, data_dir, "res_request").drop("idr")
    box_office.issue_tickets(store, requests_df)
    box_office.cancel_held_tickets(store, requests_df)
    return box_office.read_request_decisions(store).select(*_OUTCOME_COLUMNS)


def active_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that are active after all requests are processed."""
    requests_df, pools_df, tickets_df = read_tables(
        spark, data_dir, "res_request", *_STATE_TABLES
    )
    return state.active_reservations(
        replay.replay_requests(requests_df, pools_df, tickets_df), tickets_df
    )


def pool_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's capacity and counter after all requests are processed."""
    requests_df, pools_df, tickets_df = read_tables(
        spark, data_dir, "res_request", *_STATE_TABLES
    )
    return state.pool_occupancy(
        replay.replay_requests(requests_df, pools_df, tickets_df), pools_df
    )


def pool_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each pool sold out and how much demand it rejected."""
    requests_df, pools_df, tickets_df = read_tables(
        spark, data_dir, "res_request", *_STATE_TABLES
    )
    return demand.pool_sellout(
        replay.replay_requests(requests_df, pools_df, tickets_df), pools_df, tickets_df
    )


def late_request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that succeeded or failed only because batches arrived out of order."""
    return demand.late_request_impact(
        *read_tables(spark, data_dir, "res_request", *_STATE_TABLES)
    )


def required_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity each pool would have needed to meet all demand."""
    return demand.required_capacity(
        *read_tables(spark, data_dir, "res_request", *_STATE_TABLES)
    )


def pool_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the first pool in stored copies of the tables, and return the counts per pool."""
    store = _init_reservation_store(spark, data_dir, with_log=True)
    _reset_first_pool(store)
    return box_office.get_pool_counts(store)


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the audit log month by month, reset the first pool, then compact and return the log."""
    store = Store.scratch(spark)
    pools_df, attempts_df = read_tables(spark, data_dir, "res_config", "res_attempt")
    box_office.initialize_reservations(
        store, pools_df, empty_table(spark, "res_reservation")
    )
    monthly_table = Table(
        "archive", partition="month", derived_as=month_label("attempt_at")
    )
    for month in sorted(monthly_table.partitions_of(attempts_df)):
        box_office.import_attempts(
            store, attempts_df.filter(monthly_table.partition_value == month), month
        )
    _reset_first_pool(store)
    compact(store, box_office.ATTEMPTS)
    return store.read(box_office.ATTEMPTS).select(*attempts_df.columns)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored counters, and return the pools whose counter did not match their tickets."""
    return box_office.repair_counters(_init_reservation_store(spark, data_dir))


def log_ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the audit log and the ticket table."""
    attempts_df, tickets_df = read_tables(
        spark, data_dir, "res_attempt", "res_reservation"
    )
    return reconciliation.find_log_discrepancies(attempts_df, tickets_df)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged reservations that violate the limit of one ticket per person and pool."""
    return reconciliation.double_bookings(read_table(spark, data_dir, "res_attempt"))


def lookup_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ticket tokens held by each person who requested a cancellation."""
    tickets_df, requests_df = read_tables(
        spark, data_dir, "res_reservation", "res_request"
    )
    return state.lookup_reservations(tickets_df, requests_df.filter(rules.IS_CANCEL))


def waiting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people rejected by a full pool, queued for the seats that are now available."""
    return demand.waiting_list(
        *read_tables(spark, data_dir, "res_attempt", *_STATE_TABLES)
    )


def recent_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 entries of the audit log."""
    return audit.recent_attempts(read_table(spark, data_dir, "res_attempt"), 30)


def attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of logged attempts per pool and outcome."""
    return audit.attempt_summary(read_table(spark, data_dir, "res_attempt"))


def attempt_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of attempt IDs that are missing from the audit log."""
    return audit.attempt_id_gaps(read_table(spark, data_dir, "res_attempt"))


def ticket_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued ticket with its cancellation and how long it was held."""
    return audit.ticket_lifetimes(read_table(spark, data_dir, "res_attempt"))


def occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's counter and its running maximum after every successful attempt."""
    return audit.occupancy_timeline(read_table(spark, data_dir, "res_attempt"))


def failed_cancel_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure cause of each logged cancellation that matched no ticket."""
    return audit.failed_cancel_causes(read_table(spark, data_dir, "res_attempt"))


def token_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of people linked by using the same token."""
    return callers.token_sharing_groups(read_table(spark, data_dir, "res_attempt"))


def applicants_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of callers per pool and across all pools."""
    calls_df = callers.all_calls(
        *read_tables(spark, data_dir, "res_attempt", "res_request")
    )
    return callers.applicants_estimate(calls_df)


def heavy_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers that each account for more than 0.2% of all calls."""
    calls_df = callers.all_calls(
        *read_tables(spark, data_dir, "res_attempt", "res_request")
    )
    return callers.heavy_requesters(calls_df, share=0.002)


def cancel_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent ticket's cancellation probability, training on the preceding months."""
    return propensity.cancel_propensity(
        read_table(spark, data_dir, "res_attempt"), LAST_FULL_MONTH
    )


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream per pool and hour, and return the stored counts."""
    store = Store.scratch(spark)
    requests_df = stream_table(spark, data_dir, "res_request")
    traffic.start_request_rates(store, requests_df).awaitTermination()
    return store.read(traffic.REQUEST_RATES)


def retry_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream per person and store it, to expose retry storms and bots."""
    store = Store.scratch(spark)
    requests_df = stream_table(spark, data_dir, "res_request")
    traffic.start_retry_sessions(store, requests_df, gap_seconds=600).awaitTermination()
    return store.read(traffic.SESSIONS)
