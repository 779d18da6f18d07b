"""Process reservations for events with limited capacity, and audit the results.

The operators share four table schemas:

- *pools*: ``pool_id, max_reservations, current_reservations``, an event's capacity and counter;
- *tickets*: ``pool_id, pesel, idr, created_at``, the person and token for each reserved seat;
- *requests*: ``request_seq, pool_id, requested_at, op, pesel, idr``, reserve and cancel requests;
- *attempts*: ``attempt_id, pool_id, pesel, status, idr, attempt_at, error_msg``, the audit log.

An *outcome* is a request with its ``status``, its ``error_msg`` and a ``turn``, a sequence number
that gives the processing order within its pool.
"""
