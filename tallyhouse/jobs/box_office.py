"""Reservation tables (pool counters, tickets and audit log) and the jobs that update them.

Every job commits the three tables atomically, so they stay consistent. The audit log records the
``request_seq`` of each processed request, which is used to detect duplicates. A batch writes only
the tickets and counters that it changes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import StructType

from tallyhouse.operators.reservations.admission import cancel_reservations
from tallyhouse.operators.reservations.reconciliation import (
    find_counter_discrepancies,
    repair_pool_counters,
)
from tallyhouse.operators.reservations.replay import callers_tickets, replay_requests
from tallyhouse.operators.reservations.rules import (
    CALL_ORDER,
    HOLDER_KEYS,
    IS_CANCEL,
    IS_SUCCESS,
    IS_RESERVE,
    TICKET_KEYS,
    fill_missing_tokens,
)
from tallyhouse.operators.reservations.state import (
    attempt_log,
    get_counter_changes,
    apply_cancels_to_pools,
    get_ticket_changes,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import broadcast_bytes
from tallyhouse.sources.compaction import compact_fragmented_tables
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.scratch import (
    checkpoint_dataframe,
    clearing_scratch,
    materialize_to_parquet,
)
from tallyhouse.sources.store import Progress, Store, Table
from tallyhouse.sources.tables import empty_table

# Adjacent pool IDs share a partition, so partition pruning skips the files of inactive events.
_POOL_BLOCK = "pmod(pool_id DIV 4096, 256)"
# Estimated broadcast size of one caller's key.
_BYTES_PER_CALLER = 64

POOLS = Table("counters", keys=("pool_id",))
TICKETS = Table(
    "tickets", partition="pool_block", derived_as=_POOL_BLOCK, keys=tuple(HOLDER_KEYS)
)
ATTEMPTS = Table("attempts", partition="pool_block", derived_as=_POOL_BLOCK)

# Columns that the audit log adds to the attempt schema. They are null in seeded or imported rows.
_DECISION_COLUMNS = "request_seq BIGINT, op STRING, batch_no INT, counter BIGINT"

_LAST_ATTEMPT_ID_KEY = "last attempt id"
_LAST_BATCH_KEY = "last request batch"
_HAS_DECISIONS_KEY = "has decided requests"


def initialize_reservations(
    store: Store,
    pools: DataFrame,
    tickets: DataFrame,
    attempts: DataFrame | None = None,
) -> None:
    """Seed the initial state if the store has none. The audit log starts empty by default."""
    audit_log = (
        empty_table(store.spark, "res_attempt") if attempts is None else attempts
    )
    store.seed({POOLS: pools, TICKETS: tickets, ATTEMPTS: _to_log_schema(audit_log)})


def read_request_decisions(store: Store) -> DataFrame:
    """Return the audit log row with the outcome of each request processed in this store."""
    return store.read(ATTEMPTS).filter("request_seq IS NOT NULL")


@clearing_scratch()
def decide_requests(
    store: Store,
    requests: DataFrame,
    order: Sequence[str] = CALL_ORDER,
    progress: Progress | None = None,
) -> None:
    """Process and log reserve and cancel requests, skipping those already processed.

    ``progress`` is committed along with the new state.
    """
    scope = _RequestScope(store, requests)
    outcomes = materialize_to_parquet(
        replay_requests(requests, *scope.of_callers(), order, scope.decided)
    )
    scope.commit(outcomes, get_counter_changes(outcomes), order, progress)


@clearing_scratch()
def apply_cancels(store: Store, requests: DataFrame) -> None:
    """Process and log only the cancel requests, which need no sequential replay."""
    cancels = requests.filter(IS_CANCEL)
    scope = _RequestScope(store, cancels)
    if scope.decided is not None:
        cancels = cancels.dropDuplicates(["request_seq"])
        cancels = cancels.join(scope.decided, "request_seq", "left_anti")
    outcomes = materialize_to_parquet(
        cancel_reservations(cancels, scope.pools, scope.tickets)
    )
    affected_pools = scope.pools.join(
        outcomes.filter(IS_SUCCESS), "pool_id", "left_semi"
    )
    scope.commit(outcomes, apply_cancels_to_pools(outcomes, affected_pools), CALL_ORDER)


def issue_tickets(store: Store, requests: DataFrame) -> DataFrame:
    """Process reserve requests and return their audit log rows with the generated tokens.

    Requests do not need an ``idr``. A retried request returns its originally issued token.
    """
    reserves = requests.filter(IS_RESERVE).withColumn("idr", expr("string(NULL)"))
    decide_requests(store, fill_missing_tokens(reserves))
    return read_request_decisions(store).join(reserves, "request_seq", "left_semi")


@clearing_scratch()
def cancel_held_tickets(store: Store, requests: DataFrame) -> None:
    """Apply cancel requests, looking up each holder's current token in the tickets table."""
    cancels = requests.filter(IS_CANCEL).drop("idr")
    tickets = store.read(TICKETS, TICKETS.partitions_of(cancels)).select(*TICKET_KEYS)
    tickets = materialize_to_parquet(
        tickets.join(cancels.select(*HOLDER_KEYS).distinct(), HOLDER_KEYS, "left_semi")
    )
    apply_cancels(
        store,
        materialize_to_parquet(
            lookup_join(cancels, tickets, HOLDER_KEYS, spread_by="request_seq")
        ),
    )


def decide_deliveries(store: Store, requests: DataFrame) -> None:
    """Process pending batches in ascending ``batch_no`` order, committing after each one."""
    while True:
        last_batch_no = store.progress(_LAST_BATCH_KEY)
        pending = (
            requests
            if last_batch_no is None
            else requests.filter(f"batch_no > {last_batch_no}")
        )
        if (batch_no := pending.selectExpr("min(batch_no)").first()[0]) is None:
            return
        batch = pending.filter(f"batch_no = {batch_no}")
        decide_requests(store, batch, progress={_LAST_BATCH_KEY: batch_no})
        compact_fragmented_tables(store)


def import_attempts(store: Store, attempts: DataFrame, delivery_id: str) -> None:
    """Append historical audit log rows. Importing the same ``delivery_id`` again is a no-op."""
    if not store.progress(progress_key := f"imported {delivery_id}"):
        store.commit(
            [ATTEMPTS.append(_to_log_schema(attempts))],
            {progress_key: True, _LAST_ATTEMPT_ID_KEY: None},
        )


def reset_pool(store: Store, pool_id: int) -> None:
    """Reset a pool's counter to zero and delete its tickets and log rows, keeping its limit."""
    pool_filter = f"pool_id = {pool_id:d}"
    partitions = TICKETS.partitions_of(
        store.spark.sql(f"SELECT {pool_id:d}L AS pool_id")
    )
    zeroed_pool = (
        store.read(POOLS)
        .filter(pool_filter)
        .withColumn("current_reservations", expr("0L"))
    )
    store.commit(
        [
            store.amend(POOLS, zeroed_pool),
            store.amend(
                TICKETS,
                store.read(TICKETS, partitions).filter(pool_filter),
                deleted="true",
            ),
            ATTEMPTS.replace_partitions(
                partitions,
                store.read(ATTEMPTS, partitions).filter(f"NOT {pool_filter}"),
            ),
        ]
    )


def repair_counters(store: Store) -> DataFrame:
    """Set each pool's counter to its ticket count and return the pre-repair discrepancies."""
    pools = store.read(POOLS)
    discrepancies = checkpoint_dataframe(
        find_counter_discrepancies(pools, store.read(TICKETS))
    )
    store.commit([POOLS.replace(repair_pool_counters(pools, discrepancies))])
    return discrepancies


def get_pool_counts(store: Store) -> DataFrame:
    """Return every stored pool with its counts of ``tickets`` and logged ``attempts``."""
    pools = store.read(POOLS)
    for table in (TICKETS, ATTEMPTS):
        counts = store.read(table).groupBy("pool_id").agg(count("*").alias(table.name))
        pools = pools.join(counts, "pool_id", "left").fillna({table.name: 0})
    return pools


class _RequestScope:
    """The subset of stored state that a batch can affect, determined in one scan of its requests."""

    def __init__(self, store: Store, requests: DataFrame):
        self._store, self._requests = store, requests
        self._blocks, min_seq, max_seq, self._count = requests.selectExpr(
            f"CAST(collect_set({_POOL_BLOCK}) AS ARRAY<STRING>)",
            "min(request_seq)",
            "max(request_seq)",
            "count(*)",
        ).first()
        self.pools = store.read(POOLS)
        self.tickets = store.read(TICKETS, self._blocks)
        self.decided = None
        if store.progress(_HAS_DECISIONS_KEY):
            # The range filter lets Parquet skip row groups that cannot match these requests.
            audit_log = store.read(ATTEMPTS, self._blocks)
            self.decided = audit_log.filter(
                col("request_seq").between(min_seq, max_seq)
            )

    def of_callers(self) -> tuple[DataFrame, DataFrame]:
        """Return the pools and the callers' tickets, filtering the tickets during the scan.

        Pools are limited to those requested only if the batch is small enough to broadcast.
        """
        filter_to_callers = partial(
            callers_tickets, requests=self._requests, request_count=self._count
        )
        tickets = self._store.read(TICKETS, self._blocks, keys=filter_to_callers)
        if self._count * _BYTES_PER_CALLER > broadcast_bytes(self._store.spark):
            return self.pools, tickets
        return (
            self._store.read(POOLS, keys=broadcast(self._requests.select("pool_id"))),
            tickets,
        )

    def commit(
        self,
        outcomes: DataFrame,
        counter_changes: DataFrame,
        order: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        """Commit ``counter_changes`` with the ticket changes and log rows from ``outcomes``."""
        last_id = self._store.progress(_LAST_ATTEMPT_ID_KEY)
        if last_id is None:
            last_id = (
                self._store.read(ATTEMPTS).selectExpr("max(attempt_id)").first()[0] or 0
            )
        new_attempts, new_last_id = attempt_log(outcomes, last_id, order)
        writes = []
        if new_last_id > last_id:
            writes = [
                self._store.amend(POOLS, counter_changes),
                self._store.amend(
                    TICKETS, get_ticket_changes(outcomes), deleted="released"
                ),
                ATTEMPTS.append(_to_log_schema(new_attempts)),
            ]
        base_progress = {_LAST_ATTEMPT_ID_KEY: new_last_id, _HAS_DECISIONS_KEY: True}
        self._store.commit(writes, {**base_progress, **(progress or {})})


def _to_log_schema(df: DataFrame) -> DataFrame:
    return df.to(StructType.fromDDL(f"{SCHEMAS['res_attempt']}, {_DECISION_COLUMNS}"))
