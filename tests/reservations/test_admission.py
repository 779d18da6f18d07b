"""Tests for reserve-only and cancel-only batches. All identifiers and tokens are synthetic."""

import re
from unittest.mock import patch

import pytest

from tallyhouse.operators.reservations import exclusive
from tallyhouse.operators.reservations.admission import (
    admit_reservations,
    admit_single_pool,
    cancel_reservations,
)
from tallyhouse.operators.reservations.exclusive import admit_one_ticket_overall
from tallyhouse.operators.reservations.rules import (
    fill_missing_tokens,
    validate_requests,
)
from tallyhouse.operators.reservations.state import (
    active_reservations,
    lookup_reservations,
    apply_cancels_to_pools,
)
from tallyhouse.plans.reservations import queries
from tallyhouse.session import BROADCAST_BYTES_KEY
from tests.reservations.model import (
    OUTCOME_COLUMNS,
    START,
    ReservationModel,
    Scenario,
    cancel,
    in_call_order,
    person,
    reserve,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def test_pesel_format_requires_eleven_ascii_digits(spark):
    # Synthetic identifiers, deliberately malformed.
    malformed = [
        "123",
        "1" * 12,
        "1" * 11 + "\n",
        " " + "1" * 11,
        "-" + "1" * 10,
        "١" * 11,
        " ",
    ]
    pesels = ["00000000001", None, "", *malformed]
    requests = [reserve(seq, pesel) for seq, pesel in enumerate(pesels)]
    validated_df = validate_requests(make_df(spark, "res_request", requests * 2))
    assert_rows_equal(
        validated_df.select("pesel", "is_malformed"),
        [(pesel or None, pesel in malformed) for pesel in pesels],
    )


def test_validation_supports_custom_identifier_pattern(spark):
    requests_df = make_df(
        spark, "res_request", [reserve(1, "AB12"), reserve(2, person(1))]
    )
    validated_df = validate_requests(requests_df, pattern=r"[A-Z]{2}\d+")
    assert_rows_equal(
        validated_df.select("request_seq", "is_malformed"), [(1, False), (2, True)]
    )


def test_generates_tokens_only_for_reserves_missing_one(spark):
    without_token = [
        reserve(1, person(1))._replace(idr=None),
        reserve(2, person(1))._replace(idr=""),
    ]
    requests_df = make_df(
        spark,
        "res_request",
        [*without_token, reserve(3, person(1)), cancel(4, person(1), None)],
    )
    # The secrets are dummy test values.
    tokens, same_secret_tokens, other_secret_tokens = (
        [
            token
            for (token,) in collect_rows(
                fill_missing_tokens(requests_df, secret), "idr"
            )
        ]
        for secret in "aab"
    )
    assert tokens == same_secret_tokens and tokens[2:] == ["T3", None]
    assert len({*tokens[:2], *other_secret_tokens[:2]}) == 4
    assert re.fullmatch("[0-9A-F]{32}", tokens[0])


@pytest.mark.parametrize("people", [14, 400])
def test_reserves_match_reference_model(spark, people):
    scenario = Scenario.random(seed=people, people=people)
    expected = scenario.office().outcomes(in_call_order(scenario.requests, ["reserve"]))
    assert_rows_equal(
        admit_reservations(*scenario.frames(spark)).select(*OUTCOME_COLUMNS), expected
    )


@pytest.mark.parametrize("limit", [0, 1, 60, 10_000])
def test_single_pool_matches_reference_model(spark, limit):
    scenario = Scenario.random(seed=limit, people=100)
    single_pool_requests = [
        row._replace(pool_id=1) for row in in_call_order(scenario.requests, ["reserve"])
    ]
    expected = [
        (row[0], *row[3:])
        for row in ReservationModel([(1, limit, 0)], []).outcomes(single_pool_requests)
    ]
    outcomes_df = admit_single_pool(
        make_df(spark, "res_request", scenario.requests), limit
    )
    assert_rows_equal(
        outcomes_df.select("request_seq", "pesel", "status", "idr"), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_cancels_match_reference_model(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    scenario = Scenario.random(seed=5)
    requests_df, pools_df, tickets_df = scenario.frames(spark)
    model = scenario.office()
    outcomes_df = cancel_reservations(requests_df, pools_df, tickets_df)

    expected = model.outcomes(in_call_order(scenario.requests, ["cancel"]))
    assert {row[4] for row in expected} == {0, 2, 4, 9}
    assert_rows_equal(outcomes_df.select(*OUTCOME_COLUMNS), expected)
    assert_rows_equal(apply_cancels_to_pools(outcomes_df, pools_df), model.pool_rows())
    assert_rows_equal(active_reservations(outcomes_df, tickets_df), model.ticket_rows())


@pytest.mark.parametrize("people", [160, 600])
def test_one_ticket_overall_matches_reference_model(spark, people):
    scenario = Scenario.random(seed=3, people=people)
    model = scenario.office(one_ticket_overall=True)
    expected = model.outcomes(in_call_order(scenario.requests, ["reserve"]))
    assert_rows_equal(
        admit_one_ticket_overall(*scenario.frames(spark)).select(*OUTCOME_COLUMNS),
        expected,
    )


def test_rejections_cascade_through_long_chain_of_pools(spark):
    """The previous person fills each person's first-choice pool, so they get the next pool."""
    requests = [reserve(1, person(1), pool=1)]
    for number in range(2, 300):
        requests += [
            reserve(2 * number, person(number), pool=number - 1),
            reserve(2 * number + 1, person(number), pool=number),
        ]
    scenario = Scenario(requests, [(pool, 1, 0) for pool in range(1, 300)], [])
    with patch.object(exclusive, "_settle", wraps=exclusive._settle) as settle_spy:
        outcomes_df = admit_one_ticket_overall(*scenario.frames(spark))
    assert settle_spy.call_count == 1
    assert_rows_equal(
        outcomes_df.select("request_seq", "status"),
        [(row.request_seq, 0 if row.request_seq % 2 else 1) for row in requests],
    )


def test_one_ticket_overall_query(spark, data):
    scenario = Scenario.load(data)
    model = scenario.office(one_ticket_overall=True)
    outcomes = model.outcomes(in_call_order(scenario.requests, ["reserve"]))
    expected = [
        (seq, pool, pesel, status) for seq, pool, _, pesel, status, _ in outcomes
    ]
    assert_rows_equal(queries.admit_one_ticket_overall(spark, data), expected)


def test_lookup_returns_each_matching_ticket_once(spark):
    tickets = [
        ("A", 1, person(1)),
        ("B", 2, person(1)),
        ("C", 1, person(2)),
        ("D", 1, ""),
    ]
    tickets_df = make_df(
        spark, "res_reservation", [(*ticket, START) for ticket in tickets]
    )
    people_df = make_df(
        spark,
        "pesel STRING",
        [(person(1),), (person(1),), (person(3),), ("",), (None,)],
    )
    assert_rows_equal(
        lookup_reservations(tickets_df, people_df),
        [(1, person(1), "A"), (2, person(1), "B")],
    )
