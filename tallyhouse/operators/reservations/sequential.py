"""``mapInArrow`` functions for the parts of a replay that must process calls sequentially.

Spark filters, partitions and sorts the input rows. The only state kept here is one person's
ticket, or one pool's counter and the tickets of the people still competing for its seats.
"""

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Step types. SKIP is a no-op. OPEN starts a period with a given counter and CONTINUE with the
# current one. RESERVE and CANCEL evaluate a call. HOLD and RELEASE unconditionally record that a
# person holds, or no longer holds, a ticket.
SKIP, OPEN, CONTINUE, RESERVE, CANCEL, HOLD, RELEASE = range(7)

STEP_COLUMNS = ("pesel", "step", "idr")


def without_limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``succeeded`` ignoring capacity, on rows sorted by person, pool and replay order."""
    current_key = None
    has_ticket = False
    held_token = None
    for batch in batches:
        success_flags = []
        for pool_id, pesel, step, token in _iter_rows(batch, "pool_id", *STEP_COLUMNS):
            if (pool_id, pesel) != current_key:
                current_key, has_ticket = (pool_id, pesel), False
            succeeded = (
                has_ticket and held_token == token
                if step == CANCEL
                else step != SKIP and not has_ticket
            )
            if succeeded:
                has_ticket, held_token = not has_ticket, token
            success_flags.append(succeeded)
        yield _replace_column(batch, "succeeded", success_flags)


def within_limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a ``counter`` snapshot for each period opening and each successful call.

    Steps must be sorted by pool and replay order. An ``OPEN`` row sets a pool's limit and counter,
    and one must precede any call to be evaluated.
    """
    for batch, snapshot_mask, counters, _ in _replay_pool_steps(batches):
        snapshots = _replace_column(
            batch.drop_columns(list(STEP_COLUMNS)), "counter", counters
        )
        yield snapshots.filter(pa.array(snapshot_mask, pa.bool_()))


def whole_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``succeeded``, ``counter`` and ``seats`` on steps sorted by pool and replay order.

    In a pool without an ``OPEN`` row, every call fails and ``counter`` and ``seats`` are null.
    """
    for batch, *columns in _replay_pool_steps(batches):
        for name, values in zip(("succeeded", "counter", "seats"), columns):
            batch = _replace_column(batch, name, values)
        yield batch


def _replay_pool_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each batch with three per-row lists: opening-or-success flags, counters and limits."""
    current_pool_id = None
    seats = None
    limit = None
    counter = None
    held_tokens = {}
    for batch in batches:
        snapshot_mask, counters, limits = [], [], []
        openings = batch.select(["seats", "counter"]).filter(
            batch["step"].to_numpy() == OPEN
        )
        opening_states = zip(*(column.to_pylist() for column in openings.columns))
        for pool_id, pesel, step, token in _iter_rows(batch, "pool_id", *STEP_COLUMNS):
            if pool_id != current_pool_id:
                current_pool_id = pool_id
                seats = None
                counter = None
                held_tokens = {}
            is_snapshot = False
            if step == RESERVE:
                if counter is not None and counter < limit and pesel not in held_tokens:
                    is_snapshot, counter, held_tokens[pesel] = True, counter + 1, token
            elif step == CANCEL:
                if counter is not None and held_tokens.get(pesel) == token:
                    is_snapshot, counter = True, max(counter - 1, 0)
                    del held_tokens[pesel]
            elif step == HOLD:
                held_tokens[pesel] = token
            elif step == RELEASE:
                del held_tokens[pesel]
            elif step == OPEN:
                is_snapshot, (seats, counter) = True, next(opening_states)
                limit = math.inf if seats is None else seats
            elif step == CONTINUE:
                is_snapshot = True
            snapshot_mask.append(is_snapshot)
            counters.append(counter)
            limits.append(seats)
        yield batch, snapshot_mask, counters, limits


def _iter_rows(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in column_names)
    )


def _replace_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    column_index = batch.schema.get_field_index(name)
    return batch.set_column(column_index, name, pa.array(values, batch[name].type))
