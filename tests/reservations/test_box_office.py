"""Tests for batch and streaming jobs on the reservation store. All identifiers are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import box_office
from tallyhouse.jobs.box_office import ATTEMPTS, POOLS, TICKETS, read_request_decisions
from tallyhouse.plans.reservations import queries
from tallyhouse.sources import compaction
from tallyhouse.streaming.admission import start_admission, start_concurrent_admission
from tallyhouse.streaming.landing import LandingZone, split_backfill_batches
from tests.reservations.model import (
    OUTCOME_COLUMNS,
    START,
    Request,
    Scenario,
    cancel,
    in_arrival_order,
    in_call_order,
    person,
    reserve,
    rows_seen_by,
)
from tests.support import (
    assert_rows_equal,
    failing_commit,
    drop_last_checkpoint_commit,
    make_df,
    reopen_store,
    collect_rows,
    query_rows,
)

OUT_OF_RANGE_POOL_ID = 1_000_000


def seed_reservation_store(store, scenario, attempts=None):
    requests_df, pools_df, tickets_df = scenario.frames(store.spark)
    attempts_df = attempts and make_df(store.spark, "res_attempt", attempts)
    box_office.initialize_reservations(store, pools_df, tickets_df, attempts_df)
    return requests_df


def assert_state(store, model, expected_outcomes):
    store = reopen_store(store)
    assert_rows_equal(
        read_request_decisions(store).select(*OUTCOME_COLUMNS), expected_outcomes
    )
    assert_rows_equal(store.read(POOLS), model.pool_rows())
    tickets_df = store.read(TICKETS).select("pool_id", "pesel", "idr", "created_at")
    assert_rows_equal(tickets_df, model.ticket_rows())


def get_requests_in_processing_order(outcomes_df, requests):
    requests_by_seq = {request.request_seq: request for request in requests}
    return [
        requests_by_seq[seq]
        for _, seq in sorted(collect_rows(outcomes_df, "attempt_id", "request_seq"))
    ]


def test_requests_are_processed_exactly_once_across_failures_and_reruns(store):
    scenario = Scenario.random(seed=1, requests=400)
    existing_attempt = (41, 1, "bad", 2, None, None, "Invalid PESEL format")
    requests_df = seed_reservation_store(store, scenario, [existing_attempt])

    box_office.decide_requests(store, requests_df.filter("request_seq < 1000"))
    with failing_commit():
        box_office.decide_requests(reopen_store(store), requests_df)
    for _ in range(2):
        store = reopen_store(store)
        seed_reservation_store(store, scenario, [existing_attempt])
        box_office.decide_requests(store, requests_df)

    model = scenario.office()
    ordered_requests = in_call_order(scenario.requests)
    assert_state(store, model, model.outcomes(ordered_requests))
    attempts = sorted(collect_rows(store.read(ATTEMPTS)))
    assert attempts[0] == (*existing_attempt, None, None, None, None)
    assert [row[0] for row in attempts] == list(range(41, 42 + len(ordered_requests)))
    assert (
        get_requests_in_processing_order(
            read_request_decisions(store), ordered_requests
        )
        == ordered_requests
    )


def test_restart_skips_committed_batches(store):
    scenario = Scenario.random(seed=2, requests=400)
    requests_df = seed_reservation_store(store, scenario)
    with failing_commit(after=2):
        box_office.decide_deliveries(store, requests_df)
    assert set(
        collect_rows(read_request_decisions(reopen_store(store)), "batch_no")
    ) == {(1,), (2,)}

    box_office.decide_deliveries(reopen_store(store), requests_df)
    model = scenario.office()
    assert_state(store, model, model.outcomes(in_arrival_order(scenario.requests)))


def test_batch_replays_and_writes_only_affected_rows(store):
    tickets = [
        (f"H{number}", 1 + number % 50, person(number), START)
        for number in range(2_000)
    ]
    requests = [cancel(1, person(0), "H0"), reserve(2, person(5_000))]
    scenario = Scenario(requests, [(pool, 40, 40) for pool in range(1, 51)], tickets)
    requests_df = seed_reservation_store(store, scenario)
    files_before = set(Path(store.root).rglob("*.parquet"))
    with (
        rows_seen_by(store.spark, "without_limits") as person_replay_pesels,
        rows_seen_by(store.spark, "within_limits") as pool_replay_pesels,
    ):
        box_office.decide_requests(store, requests_df)

    new_files = set(Path(store.root).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 5
    assert {*person_replay_pesels.value, *pool_replay_pesels.value} <= {
        None,
        person(0),
        person(5_000),
    }
    model = scenario.office()
    assert_state(store, model, model.outcomes(requests))


def test_issued_token_is_persisted_and_cancels_its_ticket_once(spark, store):
    requests = [reserve(number, person(number)) for number in (1, 2, 3)]
    requests_df = seed_reservation_store(
        store, Scenario(requests, [(1, 2, 0)], [])
    ).drop("idr")
    first_run, second_run = (
        sorted(
            collect_rows(
                box_office.issue_tickets(reopen_store(store), requests_df),
                "pesel",
                "idr",
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run and first_run[2] == (person(3), None)

    cancels = [
        cancel(10, *first_run[0]),
        cancel(11, *first_run[0]),
        cancel(12, person(2), first_run[0][1]),
    ]
    box_office.decide_requests(
        reopen_store(store), make_df(spark, "res_request", cancels)
    )
    outcomes_df = read_request_decisions(reopen_store(store)).filter(
        "request_seq >= 10"
    )
    assert_rows_equal(
        outcomes_df.select("request_seq", "status"), [(10, 0), (11, 4), (12, 4)]
    )


def test_issue_tickets_query(spark, data):
    scenario = Scenario.load(data)
    result = collect_rows(queries.issue_tickets(spark, data))
    issued_tokens = {
        seq: token for seq, _, op, _, _, token in result if op == "reserve" and token
    }
    input_tokens = {request.idr for request in scenario.requests} | {
        row[0] for row in scenario.tickets
    }
    assert all(re.fullmatch("[0-9A-F]{32}", token) for token in issued_tokens.values())
    assert len(set(issued_tokens.values()) - input_tokens) == len(issued_tokens)

    model = scenario.office()
    reserves, cancels = (
        in_call_order(scenario.requests, [op]) for op in ("reserve", "cancel")
    )
    expected = model.outcomes(
        row._replace(idr=issued_tokens.get(row.request_seq)) for row in reserves
    )
    active_tokens = {
        ticket_key: token for ticket_key, (token, _) in model.tickets.items()
    }
    cancels = [
        row._replace(idr=active_tokens.get((row.pool_id, row.pesel))) for row in cancels
    ]
    expected += model.outcomes(cancels)
    assert_rows_equal(result, expected)


def test_import_attempts_is_idempotent_and_advances_id_sequence(spark, store):
    requests_df = seed_reservation_store(
        store, Scenario([reserve(1, person(1))], [(1, 1, 0)], [])
    )
    archive_df = make_df(spark, "res_attempt", [(41, 1, "bad", 2, None, None, None)])
    for _ in range(2):
        box_office.import_attempts(store, archive_df, "august")
        box_office.decide_requests(store, requests_df)
    assert_rows_equal(store.read(ATTEMPTS).select("attempt_id"), [(41,), (42,)])


def test_one_micro_batch_per_input_batch_with_compaction(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "MANY_FOLDERS", 3)
    scenario = Scenario.random(seed=5, requests=400)
    requests_df = seed_reservation_store(store, scenario)
    landing = LandingZone(spark, str(tmp_path / "landing"), "res_request")
    for batch_df in split_backfill_batches(requests_df, "batch_no", count=100):
        landing.deliver(batch_df)
        start_admission(store, landing.stream()).awaitTermination()

    assert store.progress("admission batch") == 3 and len(store.folders(ATTEMPTS)) == 2
    model = scenario.office()
    assert_state(store, model, model.outcomes(in_arrival_order(scenario.requests)))


def test_apply_cancels_updates_tickets_and_counters_idempotently(store):
    scenario = Scenario.random(seed=3, requests=400)
    requests_df = seed_reservation_store(store, scenario)
    for _ in range(2):
        box_office.apply_cancels(store, requests_df)
    model = scenario.office()
    assert_state(
        store, model, model.outcomes(in_call_order(scenario.requests, ["cancel"]))
    )


def test_reset_clears_one_pool_without_rewriting_other_partitions(store):
    pools = (1, 2, OUT_OF_RANGE_POOL_ID)
    tickets = [(f"T{pool}", pool, person(1), START) for pool in pools]
    attempts = [(pool, pool, person(1), 0, f"T{pool}", START, None) for pool in pools]
    seed_reservation_store(
        store, Scenario([], [(pool, 5, 1) for pool in pools], tickets), attempts
    )
    files_before = set(store.read(ATTEMPTS).inputFiles())

    with failing_commit():
        box_office.reset_pool(store, 1)
    assert_rows_equal(
        box_office.get_pool_counts(reopen_store(store)),
        [(pool, 5, 1, 1, 1) for pool in pools],
    )

    for _ in range(2):
        box_office.reset_pool(store, 1)
        expected = [
            (1, 5, 0, 0, 0),
            (2, 5, 1, 1, 1),
            (OUT_OF_RANGE_POOL_ID, 5, 1, 1, 1),
        ]
        assert_rows_equal(box_office.get_pool_counts(reopen_store(store)), expected)
    assert len(files_before & set(store.read(ATTEMPTS).inputFiles())) == 1


def test_repair_removes_counter_drift(store):
    ticket_keys = [(1, 1), (2, 1), (2, 2), (9, 1)]
    tickets = [
        (f"T{pool}{number}", pool, person(number), START)
        for pool, number in ticket_keys
    ]
    seed_reservation_store(
        store, Scenario([], [(1, 5, 1), (2, 1, 0), (3, 5, 4)], tickets)
    )
    unknown_pool_row = (9, None, None, 1, None, None)

    discrepancies_df = box_office.repair_counters(store)
    assert_rows_equal(
        discrepancies_df,
        [(2, 1, 0, 2, -2, True), (3, 5, 4, 0, 4, False), unknown_pool_row],
    )
    assert_rows_equal(store.read(POOLS), [(1, 5, 1), (2, 1, 2), (3, 5, 0)])
    assert_rows_equal(
        box_office.repair_counters(store), [(2, 1, 2, 2, 0, True), unknown_pool_row]
    )


def test_stream_handles_restarts_replayed_batches_and_redelivery(
    spark, store, tmp_path
):
    scenario = Scenario.random(seed=4, requests=400)
    requests_df = seed_reservation_store(store, scenario)
    landing = LandingZone(spark, str(tmp_path / "landing"), "res_request")

    def run_admission_stream():
        start_admission(reopen_store(store), landing.stream()).awaitTermination()

    landing.deliver(requests_df.filter("batch_no = 1"))
    run_admission_stream()
    drop_last_checkpoint_commit(store, "admission")
    landing.deliver(requests_df.filter("batch_no = 2"))
    with failing_commit():
        run_admission_stream()
    landing.deliver(requests_df)
    run_admission_stream()

    model = scenario.office()
    assert_state(store, model, model.outcomes(in_arrival_order(scenario.requests)))


def test_sources_are_processed_round_robin_regardless_of_sequence_numbers(
    spark, store, tmp_path
):
    seed_reservation_store(store, Scenario([], [(1, 4, 0)], []))
    web, phone = (
        LandingZone(spark, str(tmp_path / name), "res_request")
        for name in ("web", "phone")
    )

    def ingest_and_process(**requests_by_source):
        for landing, requests in zip((web, phone), requests_by_source.values()):
            if requests:
                landing.deliver(make_df(spark, "res_request", requests))
        streams = [web.stream(), phone.stream()]
        start_concurrent_admission(reopen_store(store), streams).awaitTermination()

    ingest_and_process(
        web=[reserve(number, person(number)) for number in (1, 2, 3, 4)],
        phone=[
            reserve(901, person(1)),
            reserve(902, person(5)),
            reserve(903, person(6)),
        ],
    )
    ingest_and_process(
        web=[], phone=[cancel(904, person(1), "T1"), reserve(905, person(6))]
    )

    decisions = sorted(
        collect_rows(
            read_request_decisions(reopen_store(store)),
            "attempt_id",
            "request_seq",
            "status",
        )
    )
    expected = [
        (1, 0),
        (901, 3),
        (2, 0),
        (902, 0),
        (3, 0),
        (903, 1),
        (4, 1),
        (904, 0),
        (905, 0),
    ]
    assert [row[1:] for row in decisions] == expected


def test_concurrent_admission_query_is_serializable(spark, data):
    scenario = Scenario.load(data)
    outcomes_df = queries.concurrent_admission(spark, data)
    processed_requests = get_requests_in_processing_order(
        outcomes_df, scenario.requests
    )
    assert (
        sorted(processed_requests)
        == in_call_order(scenario.requests)
        != processed_requests
    )
    assert_rows_equal(
        outcomes_df.select(*OUTCOME_COLUMNS),
        scenario.office().outcomes(processed_requests),
    )


def test_admission_by_source_is_serializable_and_preserves_per_source_order(
    spark, data
):
    source_by_request = {
        Request(*row[:-1]): row[-1] for row in query_rows(data, "FROM res_call")
    }
    outcomes_df = queries.admission_by_source(spark, data)
    processed_requests = get_requests_in_processing_order(
        outcomes_df, source_by_request
    )
    assert sorted(processed_requests) == in_call_order(source_by_request)
    for source in set(source_by_request.values()):
        source_requests = [
            request
            for request in processed_requests
            if source_by_request[request] == source
        ]
        assert source_requests == in_arrival_order(source_requests)
    assert_rows_equal(
        outcomes_df.select(*OUTCOME_COLUMNS),
        Scenario.load(data).office().outcomes(processed_requests),
    )


def test_admission_stream_query(spark, data):
    scenario = Scenario.load(data)
    ordered_requests = in_arrival_order(scenario.requests)
    outcomes = scenario.office().outcomes(ordered_requests)
    expected = [
        (*outcome, request.batch_no)
        for outcome, request in zip(outcomes, ordered_requests)
    ]
    assert_rows_equal(queries.admission_stream(spark, data), expected)


def test_attempt_log_query(spark, data):
    scenario = Scenario.load(data)
    [(last_id,)] = query_rows(data, "SELECT max(attempt_id) FROM res_attempt")
    ordered_requests = in_call_order(scenario.requests)
    numbered_outcomes = enumerate(
        zip(scenario.office().outcomes(ordered_requests), ordered_requests),
        start=last_id + 1,
    )
    assert_rows_equal(
        queries.attempt_log(spark, data).drop("error_msg"),
        [
            (attempt_id, seq, pool, pesel, status, token, request.requested_at)
            for attempt_id, (
                (seq, pool, _, pesel, status, token),
                request,
            ) in numbered_outcomes
        ],
    )


def test_replay_in_batches_query(spark, data):
    scenario = Scenario.load(data)
    model, expected = scenario.office(), []
    for batch_no, requests in groupby(
        in_arrival_order(scenario.requests), lambda row: row.batch_no
    ):
        counts_by_pool = defaultdict(Counter)
        for request in requests:
            counts_by_pool[request.pool_id][request.op, model.decide(request)] += 1
        expected += [
            (
                batch_no,
                pool,
                counts.total(),
                counts["reserve", 0],
                counts["cancel", 0],
                model.counters[pool],
            )
            for pool, counts in counts_by_pool.items()
            if pool in model.counters
        ]
    assert_rows_equal(queries.replay_in_batches(spark, data), expected)


def test_jobs_require_initialized_store(spark, store):
    with pytest.raises(LookupError, match="counters"):
        box_office.decide_requests(
            store, make_df(spark, "res_request", [reserve(1, person(1))])
        )
