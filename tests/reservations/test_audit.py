"""Tests for audit log and traffic analytics. All identifiers and tokens are synthetic."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from tallyhouse.operators.reservations import audit, callers
from tallyhouse.operators.reservations.propensity import cancel_propensity
from tallyhouse.plans.reservations import queries
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import traffic
from tallyhouse.streaming.landing import LandingZone
from tests.reservations.model import Scenario, is_valid_pesel_format, person, reserve
from tests.support import (
    assert_rows_equal,
    drop_last_checkpoint_commit,
    make_df,
    reopen_store,
    collect_rows,
    query_rows,
)

ALL_CALLS_SQL = """
    SELECT pool_id, pesel FROM res_attempt
    UNION ALL SELECT pool_id, pesel FROM (SELECT DISTINCT * FROM res_request)"""


def test_occupancy_matches_running_count_clamped_at_zero(spark):
    rng = random.Random(0)
    counters = Counter()
    peaks = Counter()
    attempts = []
    expected = []
    for attempt_id in range(3_000):
        pool = rng.choice([1, 1, 2, 3])
        granted = rng.random() < (0.7 if attempt_id // 400 % 2 else 0.3)
        counters[pool] = counters[pool] + 1 if granted else max(counters[pool] - 1, 0)
        peaks[pool] = max(peaks[pool], counters[pool])
        attempts.append(
            (attempt_id, pool, None, 0, None, None, None if granted else "cancelled")
        )
        expected.append((attempt_id, pool, None, counters[pool], peaks[pool]))
    assert_rows_equal(
        audit.occupancy_timeline(make_df(spark, "res_attempt", attempts)), expected
    )


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3], [-4, 1, 2, 10**15, 10**15 + 2]])
def test_id_gaps_and_recent_attempts_in_short_logs(spark, ids):
    attempts_df = make_df(
        spark,
        "res_attempt",
        [(attempt_id, 1, None, None, None, None, None) for attempt_id in ids],
    )
    expected = [
        (low, high, high - low - 1) for low, high in zip(ids, ids[1:]) if high > low + 1
    ]
    assert_rows_equal(
        audit.attempt_id_gaps(attempts_df).drop("after_at", "before_at"), expected
    )
    last_two = collect_rows(
        audit.recent_attempts(attempts_df, 2), "row_no", "attempt_id"
    )
    assert last_two == list(enumerate(ids[-2:], 1))


def test_applicant_estimates(spark, data):
    pesels_by_pool = defaultdict(list)
    for pool, pesel in query_rows(data, ALL_CALLS_SQL):
        if is_valid_pesel_format(pesel):
            pesels_by_pool[pool].append(pesel)
            pesels_by_pool[None].append(pesel)
    for pool, call_count, estimate in collect_rows(
        queries.applicants_estimate(spark, data)
    ):
        pesels = pesels_by_pool.pop(pool)
        assert call_count == len(pesels)
        assert abs(estimate - len(set(pesels))) <= max(2, 0.05 * len(set(pesels)))
    assert not pesels_by_pool


def test_heavy_requesters_query(spark, data):
    call_counts = Counter(
        pesel
        for _, pesel in query_rows(data, ALL_CALLS_SQL)
        if is_valid_pesel_format(pesel)
    )
    total = call_counts.total()
    expected = [
        (pesel, count, total)
        for pesel, count in call_counts.items()
        if count > 0.002 * total
    ]
    assert_rows_equal(queries.heavy_requesters(spark, data), expected)


def test_heavy_requesters_when_cardinality_exceeds_sketch_capacity(spark):
    pesel_expr = "CASE WHEN id % 3 = 0 THEN 'bot' WHEN id % 498 = 1 THEN 'just over' ELSE string(id) END"
    calls_df = spark.range(300_000).selectExpr(f"{pesel_expr} AS pesel")
    estimates = {
        pesel: estimate
        for pesel, estimate, _ in collect_rows(
            callers.heavy_requesters(calls_df, 0.002)
        )
    }
    assert estimates == {
        "bot": pytest.approx(100_000, abs=300),
        "just over": pytest.approx(603, abs=300),
    }


def test_propensity_meets_minimum_auc_on_holdout_set(spark, data):
    scored_df = queries.cancel_propensity(spark, data)
    expected = query_rows(
        data,
        """SELECT attempt_id, pool_id, EXISTS (
               FROM res_attempt r
               WHERE r.status = 0 AND r.error_msg IS NOT NULL AND r.attempt_id > g.attempt_id
                   AND r.pool_id = g.pool_id AND r.pesel = g.pesel AND r.idr = g.idr)
           FROM res_attempt g
           WHERE status = 0 AND error_msg IS NULL AND attempt_at >= '2025-10-01'""",
    )
    assert_rows_equal(scored_df.drop("probability"), expected)

    rows = scored_df.collect()
    assert all(0 < row.probability < 1 for row in rows)
    negative_scores = sorted(row.probability for row in rows if not row.cancelled)
    positive_scores = [row.probability for row in rows if row.cancelled]
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    assert u_statistic / (len(negative_scores) * len(positive_scores)) >= 0.6


def test_propensity_has_no_leakage_from_cancellations_after_cutoff(spark, tiny_data):
    attempts_df = read_table(spark, tiny_data, "res_attempt")
    censored_df = attempts_df.filter(
        expr("attempt_at < TIMESTAMP_NTZ '2025-10-01' OR error_msg IS NULL")
    )
    full_scores_df, censored_scores_df = (
        cancel_propensity(df, date(2025, 10, 1)) for df in (attempts_df, censored_df)
    )
    assert_rows_equal(
        full_scores_df.drop("cancelled"), censored_scores_df.drop("cancelled")
    )


def expected_rates(requests):
    hourly_counts = defaultdict(Counter)
    for row in set(requests):
        hour = row.requested_at.replace(minute=0, second=0, microsecond=0)
        is_malformed = bool(row.pesel) and not is_valid_pesel_format(row.pesel)
        hourly_counts[row.pool_id, hour].update(
            {"all": 1, row.op: 1, "malformed": is_malformed}
        )
    metrics = ("all", "reserve", "cancel", "malformed")
    return [
        (*key, *(counts[metric] for metric in metrics))
        for key, counts in hourly_counts.items()
    ]


def expected_sessions(requests, gap=timedelta(seconds=600)):
    sessions = []
    valid_requests = (row for row in set(requests) if is_valid_pesel_format(row.pesel))
    for pesel, event_time, op in sorted(
        (row.pesel, row.requested_at, row.op) for row in valid_requests
    ):
        session_start = event_time
        request_count = 0
        cancel_count = 0
        if (
            sessions
            and sessions[-1][0] == pesel
            and event_time - sessions[-1][2] <= gap
        ):
            _, session_start, _, request_count, cancel_count = sessions.pop()
        sessions.append(
            (
                pesel,
                session_start,
                event_time,
                request_count + 1,
                cancel_count + (op == "cancel"),
            )
        )
    return sessions


def test_traffic_stream_queries(spark, data):
    requests = Scenario.load(data).requests
    assert_rows_equal(
        queries.request_rate_stream(spark, data), expected_rates(requests)
    )
    assert_rows_equal(
        queries.retry_sessions_stream(spark, data), expected_sessions(requests)
    )


@pytest.mark.parametrize(
    ("name", "start", "table", "expected"),
    [
        (
            "request_rates",
            traffic.start_request_rates,
            traffic.REQUEST_RATES,
            expected_rates,
        ),
        (
            "retry_sessions",
            traffic.start_retry_sessions,
            traffic.SESSIONS,
            expected_sessions,
        ),
    ],
)
def test_traffic_streams_handle_late_and_duplicate_rows(
    spark, store, tmp_path, name, start, table, expected
):
    midnight = datetime(2025, 3, 30)

    def request_at(seconds, person_id=1):
        request = reserve(int(seconds * 10) * 10 + person_id, person(person_id))
        return request._replace(requested_at=midnight + timedelta(seconds=seconds))

    batches = [
        [
            request_at(-900),
            request_at(300),
            request_at(900.5),
            request_at(9_000),
            request_at(-400_000, person_id=2),
        ],
        [request_at(300), request_at(200_000), request_at(9_000, person_id=2)],
        [request_at(-300), request_at(200_000)],
    ]
    landing = LandingZone(spark, str(tmp_path / "landing"), "res_request")
    ingested_requests = []
    for batch_index, requests in enumerate(batches):
        landing.deliver(make_df(spark, "res_request", requests))
        start(reopen_store(store), landing.stream()).awaitTermination()
        ingested_requests += requests
        assert_rows_equal(reopen_store(store).read(table), expected(ingested_requests))
        if batch_index == 1:
            drop_last_checkpoint_commit(store, name)


def test_late_request_rewrites_only_affected_day_partition(spark, store, tmp_path):
    daily_requests = [
        reserve(86_400 * day + person_id, person(person_id))
        for day in range(5)
        for person_id in (1, 2)
    ]
    late_request = reserve(86_400 + 100, person(1))
    landing = LandingZone(spark, str(tmp_path / "landing"), "res_request")
    file_sets = []
    for batch in (daily_requests, [late_request]):
        landing.deliver(make_df(spark, "res_request", batch))
        traffic.start_retry_sessions(store, landing.stream()).awaitTermination()
        file_sets.append(set(store.read(traffic.SESSIONS).inputFiles()))

    assert (len(file_sets[0]), len(file_sets[0] & file_sets[1]), len(file_sets[1])) == (
        5,
        4,
        5,
    )
    assert_rows_equal(
        store.read(traffic.SESSIONS), expected_sessions([*daily_requests, late_request])
    )
