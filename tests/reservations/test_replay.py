"""Tests for replaying interleaved reserve and cancel requests. All identifiers and tokens are synthetic."""

import math
from collections import Counter

import pytest

from tallyhouse.operators.ordered import with_range_buckets
from tallyhouse.operators.reservations import replay
from tallyhouse.operators.reservations.replay import replay_requests
from tallyhouse.operators.reservations.rules import ARRIVAL_ORDER, CALL_ORDER
from tallyhouse.operators.reservations.state import (
    active_reservations,
    attempt_log,
    pool_occupancy,
)
from tallyhouse.plans.reservations import queries
from tests.reservations.model import (
    OUTCOME_COLUMNS,
    START,
    Scenario,
    cancel,
    in_arrival_order,
    in_call_order,
    is_valid_pesel_format,
    person,
    reserve,
    rows_seen_by,
)
from tests.support import assert_rows_equal, collect_rows

ANNA = person(11111111111)
BORIS = person(22222222222)


def statuses(outcomes) -> list[int]:
    return [
        status for _, status in sorted(collect_rows(outcomes, "request_seq", "status"))
    ]


def test_replay_of_five_seat_pool(spark):
    requests = [
        reserve(1, ANNA),
        reserve(2, ANNA),
        reserve(3, "123"),
        *(reserve(3 + number, person(number)) for number in range(1, 11)),
        cancel(14, ANNA, "T1"),
        cancel(15, ANNA, "T1"),
    ]
    requests, pools, tickets = Scenario(requests, [(1, 5, 0)], []).frames(spark)
    outcomes = replay_requests(requests, pools, tickets)

    assert statuses(outcomes) == [0, 3, 2, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 0, 4]
    assert_rows_equal(pool_occupancy(outcomes, pools), [(1, 5, 4, 5, 1)])
    assert_rows_equal(
        active_reservations(outcomes, tickets).select("pesel", "idr"),
        [(person(number), f"T{number + 3}") for number in range(1, 5)],
    )


@pytest.mark.parametrize(
    ("requests", "expected"),
    [
        pytest.param(
            [reserve(1, ANNA), reserve(2, ANNA)], [0, 1], id="full comes before held"
        ),
        pytest.param(
            [reserve(1, None), reserve(2, ANNA), reserve(3, ""), cancel(4, None, "T2")],
            [9, 0, 1, 4],
            id="missing person",
        ),
        pytest.param(
            [
                reserve(1, ANNA),
                reserve(2, BORIS),
                cancel(3, ANNA, "T1"),
                reserve(4, BORIS),
            ],
            [0, 1, 0, 0],
            id="freed seat is reused",
        ),
        pytest.param(
            [
                reserve(1, ANNA),
                cancel(2, ANNA, "T1"),
                reserve(3, ANNA),
                cancel(4, ANNA, "T1"),
            ],
            [0, 0, 0, 4],
            id="stale token",
        ),
        pytest.param(
            [reserve(1, ANNA), cancel(2, BORIS, "T1"), cancel(3, ANNA, "t1")],
            [0, 4, 4],
            id="borrowed or lower-case token",
        ),
        pytest.param(
            [
                reserve(1, ANNA)._replace(idr=""),
                cancel(2, ANNA, ""),
                cancel(3, ANNA, None),
            ],
            [0, 4, 4],
            id="ticket without a token",
        ),
        pytest.param([], [], id="no requests"),
    ],
)
def test_single_seat_edge_cases(spark, requests, expected):
    assert (
        statuses(replay_requests(*Scenario(requests, [(1, 1, 0)], []).frames(spark)))
        == expected
    )


def test_counter_is_clamped_at_zero_on_each_cancel(spark):
    initial_tickets = [("OLD", 1, ANNA, START)]
    scenario = Scenario(
        [cancel(1, ANNA, "OLD"), reserve(2, BORIS)],
        [(1, 5, 0), (2, 5, 3)],
        initial_tickets,
    )
    requests, pools, tickets = scenario.frames(spark)
    occupancy = pool_occupancy(replay_requests(requests, pools, tickets), pools)
    assert_rows_equal(occupancy, [(1, 5, 1, 1, 1), (2, 5, 3, 0, 0)])


def test_attempt_log_records_every_status_and_message(spark):
    requests = [
        reserve(10, "123", pool=7),
        reserve(20, ANNA, pool=7),
        reserve(30, None),
        reserve(40, ANNA),
        reserve(50, ANNA),
        reserve(60, BORIS),
        reserve(70, ANNA),
        cancel(80, "1" * 500, "X" * 500, pool=7),
        cancel(90, ANNA, "T40", pool=7),
        cancel(100, BORIS, "T40"),
        cancel(110, ANNA, "T40"),
    ]
    outcomes = replay_requests(*Scenario(requests, [(1, 2, 0)], []).frames(spark))
    log, last_id = attempt_log(outcomes, last_attempt_id=100)
    assert last_id == 111
    assert_rows_equal(
        log.select("attempt_id", "status", "idr", "error_msg"),
        [
            (101, 2, None, "Invalid PESEL format"),
            (102, 9, None, "Config row not found (reserve)"),
            (103, 9, None, "RESERVE ERROR: identifier is null"),
            (104, 0, "T40", None),
            (105, 3, None, "PESEL already has reservation"),
            (106, 0, "T60", None),
            (107, 1, None, "Global reservation limit reached"),
            (108, 2, "X" * 500, "Invalid PESEL format (cancel)"),
            (109, 9, "T40", "Config row not found (cancel)"),
            (110, 4, "T40", "No matching reservation to cancel"),
            (111, 0, "T40", "Reservation cancelled"),
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_random_scenarios_match_reference_model(spark, configure, seed):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    scenario = Scenario.random(seed)
    requests, pools, tickets = scenario.frames(spark)
    model = scenario.office()
    outcomes = replay_requests(requests, pools, tickets)

    assert_rows_equal(
        outcomes.select(*OUTCOME_COLUMNS),
        model.outcomes(in_call_order(scenario.requests)),
    )
    assert_rows_equal(active_reservations(outcomes, tickets), model.ticket_rows())
    assert_rows_equal(
        pool_occupancy(outcomes, pools).select(*pools.columns), model.pool_rows()
    )


@pytest.mark.parametrize(
    ("seed", "people", "order", "sort", "broadcast_bytes"),
    [
        (1, 14, CALL_ORDER, in_call_order, 0),
        (2, 150, ARRIVAL_ORDER, in_arrival_order, 1_000_000),
    ],
)
def test_hot_pools_match_reference_model_in_call_and_arrival_order(
    spark, configure, seed, people, order, sort, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    configure("spark.sql.shuffle.partitions", 20)
    scenario = Scenario.random(seed, people=people)
    requests, pools, tickets = scenario.frames(spark)
    model = scenario.office()
    outcomes = replay_requests(requests, pools, tickets, order)

    assert_rows_equal(
        outcomes.select(*OUTCOME_COLUMNS), model.outcomes(sort(scenario.requests))
    )
    assert_rows_equal(
        pool_occupancy(outcomes, pools).select(*pools.columns), model.pool_rows()
    )


def test_pools_skewed_by_duplicates_tickets_or_invalid_requests(spark):
    duplicates = [reserve(1, ANNA)] * 100 + [reserve(2, BORIS)]
    malformed = [reserve(seq, "123", pool=3) for seq in range(10, 60)] + [
        reserve(60, ANNA, pool=3)
    ]
    unknown_pool = [reserve(seq, ANNA, pool=9) for seq in range(100, 150)]
    initial_tickets = [
        (f"H{number}", 2, person(number), START) for number in range(100)
    ]
    requests = [
        *duplicates,
        cancel(3, person(7), "H7", pool=2),
        *malformed,
        *unknown_pool,
    ]
    scenario = Scenario(
        requests, [(1, 1, 0), (2, 100, 100), (3, 1, 0)], initial_tickets
    )
    outcomes = replay_requests(*scenario.frames(spark))
    assert_rows_equal(
        outcomes.select(*OUTCOME_COLUMNS),
        scenario.office().outcomes(in_call_order(requests)),
    )


def test_large_consecutive_ids_keep_full_precision(spark):
    pool = 2**62
    requests = [
        reserve(0, person(offset), pool + offset % 2)._replace(
            request_seq=2**62 + offset
        )
        for offset in range(4)
    ]
    scenario = Scenario(requests, [(pool, 1, 0), (pool + 1, 2, 0)], [])
    assert statuses(replay_requests(*scenario.frames(spark))) == [0, 0, 1, 0]


def test_single_seat_is_rebooked_across_periods(spark):
    """Cover the worst case for splitting: each period's initial state depends on the previous period."""
    requests = [reserve(1, person(0))]
    for number in range(1, 5):
        seq = 10 * number
        requests += [
            reserve(seq - 1, person(99)),
            cancel(seq, person(number - 1), f"T{seq - 9}"),
            reserve(seq + 1, person(number)),
        ]
    scenario = Scenario(requests, [(1, 1, 0)], [])
    assert_rows_equal(
        replay_requests(*scenario.frames(spark)).selectExpr(
            "request_seq", "status = 0"
        ),
        [(request.request_seq, request.pesel != person(99)) for request in requests],
    )


def check_replay_and_count_sequential_calls(spark, scenario) -> int:
    """Check a replay against the reference model and count requests in the sequential per-pool pass."""
    with rows_seen_by(spark, "within_limits") as seen:
        outcomes = collect_rows(
            replay_requests(*scenario.frames(spark)), *OUTCOME_COLUMNS
        )
    assert_rows_equal(
        outcomes, scenario.office().outcomes(in_call_order(scenario.requests))
    )
    return sum(pesel is not None for pesel in seen.value)


def test_pool_below_capacity_skips_sequential_pass(spark):
    requests = [reserve(2 * number, person(number % 700)) for number in range(2_000)]
    requests += [
        cancel(request.request_seq + 101, request.pesel, request.idr)
        for request in requests[::3]
    ]
    assert (
        check_replay_and_count_sequential_calls(
            spark, Scenario(requests, [(1, 1_000, 0)], [])
        )
        == 0
    )


def test_requests_to_full_pool_are_rejected_in_parallel(spark):
    requests = [reserve(2 * number, person(number)) for number in range(4_000)]
    requests += [cancel(1_001 + 500 * n, person(n), f"T{2 * n}") for n in range(10)]
    assert (
        check_replay_and_count_sequential_calls(
            spark, Scenario(requests, [(1, 50, 0)], [])
        )
        < 400
    )


def test_sequential_work_scales_linearly_with_cancels_in_sold_out_pool(spark):
    def count_sequential_requests(num_reserves):
        requests = [
            reserve(2 * number, person(number)) for number in range(num_reserves)
        ]
        requests += [
            cancel(request.request_seq + 151, request.pesel, request.idr)
            for request in requests
        ]
        return check_replay_and_count_sequential_calls(
            spark, Scenario(requests, [(1, 50, 0)], [])
        )

    small_count = count_sequential_requests(2_500)
    large_count = count_sequential_requests(5_000)
    assert large_count <= min(2.1 * small_count, 10_000)


@pytest.mark.parametrize(("seed", "people"), [(7, 6), (8, 40)])
def test_counters_match_reference_model(spark, seed, people):
    scenario = Scenario.random(seed, pools=200, requests=12_000, people=people)
    model, expected = scenario.office(), []
    for request in in_call_order(scenario.requests):
        status = model.decide(request)
        expected.append(
            (request.request_seq, status, model.counters.get(request.pool_id))
        )
    outcomes = replay_requests(*scenario.frames(spark))
    assert_rows_equal(outcomes.select("request_seq", "status", "counter"), expected)


@pytest.mark.parametrize(
    ("seed", "people", "order", "sort"),
    [(9, 6, CALL_ORDER, in_call_order), (10, 40, ARRIVAL_ORDER, in_arrival_order)],
)
def test_splitting_all_pools_into_periods_preserves_outcomes(
    spark, monkeypatch, seed, people, order, sort
):
    monkeypatch.setattr(
        replay,
        "with_hot_slices",
        lambda rows, keys, column, measured_on: with_range_buckets(rows, column),
    )
    scenario = Scenario.random(seed, pools=200, requests=12_000, people=people)
    model, expected = scenario.office(), []
    for request in sort(scenario.requests):
        status = model.decide(request)
        expected.append(
            (request.request_seq, status, model.counters.get(request.pool_id))
        )
    outcomes = replay_requests(*scenario.frames(spark), order)
    assert_rows_equal(outcomes.select("request_seq", "status", "counter"), expected)


def test_only_hot_pools_are_split_into_periods(spark):
    request_rows = [
        reserve(seq, person(seq), pool=1 if seq % 3 else seq % 100 + 2)
        for seq in range(900)
    ]
    requests, _, tickets = Scenario(request_rows, [], []).frames(spark)
    periods = (
        replay.replay_without_limits(requests, tickets)
        .select("pool_id", "period")
        .distinct()
    )
    period_counts = Counter(pool for pool, _ in periods.collect())
    assert period_counts.pop(1) > 8 and set(period_counts.values()) == {1}


def build_skewed_scenario() -> Scenario:
    """Build a scenario where people 0-299 request hot pool 1, 300-899 other pools, and the rest none."""
    pool_by_person = [1] * 300 + [2 + number % 100 for number in range(600)]
    requests = [
        reserve(2 * (n * 7 % 900), person(n), pool)
        for n, pool in enumerate(pool_by_person)
    ]
    requests += [
        cancel(r.request_seq + 401, r.pesel, r.idr, r.pool_id) for r in requests[::3]
    ]
    initial_tickets = [
        (f"H{n}", pool_by_person[n % 900], person(n), START)
        for n in range(0, 9_000, 11)
    ]
    return Scenario(
        requests,
        [(1, 100, 30), *((pool, 4, 1) for pool in range(2, 100))],
        initial_tickets,
    )


def test_per_person_pass_runs_only_for_hot_pools(spark):
    scenario = build_skewed_scenario()
    with rows_seen_by(spark, "without_limits") as seen:
        outcomes = collect_rows(
            replay_requests(*scenario.frames(spark)), *OUTCOME_COLUMNS
        )
    assert_rows_equal(
        outcomes, scenario.office().outcomes(in_call_order(scenario.requests))
    )
    assert set(seen.value) == {person(number) for number in range(0, 300, 3)}


def test_non_hot_pools_process_each_request_once_with_only_requester_tickets(spark):
    scenario = build_skewed_scenario()
    with rows_seen_by(spark, "whole_pools") as seen:
        collect_rows(replay_requests(*scenario.frames(spark)))
    requesters = [
        request.pesel for request in scenario.requests if request.pool_id != 1
    ]
    ticket_holders = [
        pesel for _, _, pesel, _ in scenario.tickets if pesel in requesters
    ]
    assert Counter(filter(None, seen.value)) == Counter(requesters + ticket_holders)


def test_final_state_queries(spark, data):
    scenario = Scenario.load(data)
    model = scenario.office()
    outcomes = model.outcomes(in_call_order(scenario.requests))
    success_counts = Counter(
        (pool, op) for _, pool, op, _, status, _ in outcomes if status == 0
    )

    assert_rows_equal(queries.replay_requests(spark, data), outcomes)
    assert_rows_equal(queries.active_reservations(spark, data), model.ticket_rows())
    assert_rows_equal(
        queries.pool_occupancy(spark, data),
        [
            (*row, success_counts[row[0], "reserve"], success_counts[row[0], "cancel"])
            for row in model.pool_rows()
        ],
    )


def test_pool_sellout(spark, data):
    scenario = Scenario.load(data)
    model = scenario.office()
    first_sellouts = {}
    rejections = {pool: [] for pool in model.limits}
    for request in in_call_order(scenario.requests):
        status, pool = model.decide(request), request.pool_id
        if (
            status == 0
            and request.op == "reserve"
            and model.counters[pool] == model.limits[pool]
        ):
            first_sellouts.setdefault(pool, (request.request_seq, request.requested_at))
        if status == 1 and is_valid_pesel_format(request.pesel):
            rejections[pool].append((pool, request.pesel))

    assert_rows_equal(
        queries.pool_sellout(spark, data),
        [
            (
                pool,
                *first_sellouts.get(pool, (None, None)),
                len(rejected_keys),
                len(rejected_keys - model.tickets.keys()),
            )
            for pool, rejected_keys in rejections.items()
        ],
    )


def test_late_request_impact(spark, data):
    scenario = Scenario.load(data)
    accepted_in_call_order, accepted_in_arrival_order = (
        {
            row[:4]
            for row in scenario.office().outcomes(sort(scenario.requests))
            if row[4] == 0
        }
        for sort in (in_call_order, in_arrival_order)
    )
    expected = [
        (*request, request in accepted_in_arrival_order)
        for request in accepted_in_call_order ^ accepted_in_arrival_order
    ]
    assert expected
    assert_rows_equal(queries.late_request_impact(spark, data), expected)


def test_required_capacity_equals_peak_occupancy_without_limits(spark, data):
    scenario = Scenario.load(data)
    model = scenario.office()
    model.limits = dict.fromkeys(model.limits, math.inf)
    peaks = dict(model.counters)
    for request in in_call_order(scenario.requests):
        if model.decide(request) == 0:
            peaks[request.pool_id] = max(
                peaks[request.pool_id], model.counters[request.pool_id]
            )
    assert_rows_equal(
        queries.required_capacity(spark, data),
        [
            (pool, limit, peaks[pool], max(peaks[pool] - limit, 0))
            for pool, limit, _ in scenario.pools
        ],
    )
