"""Sequential reference model of reservations, used to verify the distributed operators.

All identifiers and tokens in these tests are synthetic.
"""

import random
import re
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple
from unittest.mock import patch

from pyspark.accumulators import AddingAccumulatorParam

from tallyhouse.operators.reservations import replay
from tests.support import make_df, query_rows

START = datetime(2025, 11, 1)
OUTCOME_COLUMNS = ("request_seq", "pool_id", "op", "pesel", "status", "idr")


class Request(NamedTuple):
    request_seq: int
    pool_id: int
    requested_at: datetime
    op: str
    pesel: str | None
    idr: str | None
    batch_no: int


def person(number: int) -> str:
    return f"{number:011d}"


def reserve(seq, pesel, pool=1, batch=1) -> Request:
    return Request(
        seq, pool, START + timedelta(seconds=seq), "reserve", pesel, f"T{seq}", batch
    )


def cancel(seq, pesel, token, pool=1, batch=1) -> Request:
    return Request(
        seq, pool, START + timedelta(seconds=seq), "cancel", pesel, token, batch
    )


def is_valid_pesel_format(pesel) -> bool:
    return bool(re.fullmatch("[0-9]{11}", pesel or ""))


def in_call_order(requests, ops=("reserve", "cancel")) -> list[Request]:
    return sorted({request for request in requests if request.op in ops})


def in_arrival_order(requests) -> list[Request]:
    return sorted(in_call_order(requests), key=lambda request: request.batch_no)


@contextmanager
def rows_seen_by(spark, function_name: str):
    """Accumulate the ``pesel`` of every row passed to the named ``replay`` function."""
    seen_pesels = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original = getattr(replay, function_name)

    def record_batch(batch):
        seen_pesels.add(tuple(batch["pesel"].to_pylist()))
        return batch

    with patch.object(
        replay, function_name, lambda batches: original(map(record_batch, batches))
    ):
        yield seen_pesels


class ReservationModel:
    def __init__(self, pools, tickets, one_ticket_overall=False):
        self.limits = {pool: limit for pool, limit, _ in pools}
        self.counters = {pool: counter for pool, _, counter in pools}
        self.tickets = {
            (pool, pesel): (idr, created_at) for idr, pool, pesel, created_at in tickets
        }
        self.barred = (
            {pesel for _, pesel in self.tickets} if one_ticket_overall else None
        )

    def decide(self, request: Request) -> int:
        if request.pesel and not is_valid_pesel_format(request.pesel):
            return 2
        if request.pool_id not in self.limits:
            return 9
        return (
            self._reserve(request) if request.op == "reserve" else self._cancel(request)
        )

    def outcomes(self, requests) -> list[tuple]:
        """Process requests in the given order and return an ``OUTCOME_COLUMNS`` row for each."""
        rows = []
        for request in requests:
            status = self.decide(request)
            token = request.idr if request.op == "cancel" or status == 0 else None
            seq, pool, _, op, pesel, *_ = request
            rows.append((seq, pool, op, pesel or None, status, token or None))
        return rows

    def pool_rows(self) -> list[tuple]:
        return [
            (pool, limit, self.counters[pool]) for pool, limit in self.limits.items()
        ]

    def ticket_rows(self) -> list[tuple]:
        return [(*ticket_key, *ticket) for ticket_key, ticket in self.tickets.items()]

    def _reserve(self, request: Request) -> int:
        pool, pesel = request.pool_id, request.pesel
        if self.counters[pool] >= self.limits[pool]:
            return 1
        if not pesel:
            return 9
        if (pool, pesel) in self.tickets or pesel in (self.barred or ()):
            return 3
        self.tickets[pool, pesel] = request.idr or None, request.requested_at
        self.counters[pool] += 1
        if self.barred is not None:
            self.barred.add(pesel)
        return 0

    def _cancel(self, request: Request) -> int:
        ticket_key = request.pool_id, request.pesel
        token, _ = self.tickets.get(ticket_key, (None, None))
        if not (request.pesel and request.idr and token == request.idr):
            return 4
        del self.tickets[ticket_key]
        self.counters[request.pool_id] = max(0, self.counters[request.pool_id] - 1)
        return 0


@dataclass
class Scenario:
    requests: list[Request]
    pools: list[tuple]
    tickets: list[tuple]

    @classmethod
    def load(cls, data_dir: str) -> "Scenario":
        requests, pools, tickets = (
            query_rows(data_dir, f"FROM {table_name}")
            for table_name in ("res_request", "res_config", "res_reservation")
        )
        return cls([Request(*row) for row in requests], pools, tickets)

    @classmethod
    def random(
        cls, seed: int, pools: int = 30, requests: int = 1_500, people: int = 14
    ) -> "Scenario":
        """Generate low-capacity pools, drifted counters and every kind of invalid request.

        Requests are skewed so that pool 1 is a hot key.
        """
        rng = random.Random(seed)
        pool_configs = [
            (pool, rng.choice([0, 1, 3, 6, 9, 100]), rng.choice([-1, 0, 0, 2, 5, 11]))
            for pool in range(2, pools)
        ]
        tickets = [
            (f"H{pool}-{number}", pool, person(number), START)
            for pool in range(1, pools + 1)
            for number in rng.sample(range(people), rng.randrange(4))
        ]
        cancel_candidates = [(pool, pesel, idr) for idr, pool, pesel, _ in tickets]
        rows = []
        for seq in range(10, 10 + 7 * requests, 7):
            pool = 1 if rng.random() < 0.35 else rng.randint(2, pools)
            pesel = person(rng.randrange(people))
            batch = 1 + 3 * seq // (7 * requests + 10) + (rng.random() < 0.05)
            if rng.random() < 0.6 or not cancel_candidates:
                row = reserve(seq, pesel, pool, batch)
                cancel_candidates.append((pool, pesel, row.idr))
            else:
                pool, pesel, token = rng.choice(
                    cancel_candidates[-15:] if rng.random() < 0.7 else cancel_candidates
                )
                row = cancel(seq, pesel, token, pool, batch)
            if rng.random() < 0.06:
                row = row._replace(
                    pesel=rng.choice([None, "", "123", pesel + "\n", person(0)])
                )
            if rng.random() < 0.04:
                row = row._replace(idr=rng.choice([None, "", row.idr.lower()]))
            if rng.random() < 0.01:
                row = row._replace(op="hold")
            rows += [row] * (2 if rng.random() < 0.05 else 1)
        rng.shuffle(rows)
        return cls(rows, [(1, people // 2, 1), *pool_configs], tickets)

    def frames(self, spark):
        return (
            make_df(spark, "res_request", self.requests),
            make_df(spark, "res_config", self.pools),
            make_df(spark, "res_reservation", self.tickets),
        )

    def office(self, **options) -> ReservationModel:
        return ReservationModel(self.pools, self.tickets, **options)
