"""Status codes and the decision table shared by all admission operators."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first

from tallyhouse.functions.quoting import string_literal
from tallyhouse.functions.text import empty_as_null, full_match
from tallyhouse.sources.schemas import PESEL_LENGTH, TOKEN_LENGTH

RESERVE = "reserve"
CANCEL = "cancel"

# Status codes.
SUCCESS = 0
POOL_FULL = 1
MALFORMED = 2
ALREADY_HELD = 3
NOT_FOUND = 4
ERROR = 9

# Key columns for a person within a pool, and for a ticket.
HOLDER_KEYS = ["pool_id", "pesel"]
TICKET_KEYS = [*HOLDER_KEYS, "idr"]

# Sort orders in which requests can be processed.
CALL_ORDER = ("request_seq",)
ARRIVAL_ORDER = ("batch_no", "request_seq")

IS_RESERVE = f"op = '{RESERVE}'"
IS_CANCEL = f"op = '{CANCEL}'"
IS_SUCCESS = f"status = {SUCCESS}"

PESEL_PATTERN = f"[0-9]{{{PESEL_LENGTH}}}"
# A missing identifier is neither well formed nor malformed.
IS_WELL_FORMED = f"coalesce({full_match('pesel', PESEL_PATTERN)}, false)"
IS_MALFORMED = f"({empty_as_null('pesel')} IS NOT NULL AND NOT {IS_WELL_FORMED})"

# The audit log has no operation column; among successful rows, only cancels have a message.
IS_GRANT = f"({IS_SUCCESS} AND error_msg IS NULL)"
IS_RELEASE = f"({IS_SUCCESS} AND error_msg IS NOT NULL)"

# Each rule is (operation, condition, status, audit message). The first matching rule applies.
_DECISIONS = (
    (RESERVE, "malformed", MALFORMED, "Invalid PESEL format"),
    (RESERVE, "no pool", ERROR, "Config row not found (reserve)"),
    (RESERVE, "succeeded", SUCCESS, None),
    (RESERVE, "pool full", POOL_FULL, "Global reservation limit reached"),
    (RESERVE, "no person", ERROR, "RESERVE ERROR: identifier is null"),
    (RESERVE, "otherwise", ALREADY_HELD, "PESEL already has reservation"),
    (CANCEL, "malformed", MALFORMED, "Invalid PESEL format (cancel)"),
    (CANCEL, "no pool", ERROR, "Config row not found (cancel)"),
    (CANCEL, "succeeded", SUCCESS, "Reservation cancelled"),
    (CANCEL, "otherwise", NOT_FOUND, "No matching reservation to cancel"),
)


def blanks_as_null(requests: DataFrame) -> DataFrame:
    """Replace empty ``pesel`` and ``idr`` values with null. Whitespace is not trimmed."""
    return requests.withColumns(
        {name: expr(empty_as_null(name)) for name in ("pesel", "idr")}
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_seq`` and replace empty identifiers with null."""
    # With dropDuplicates, Spark would not reuse downstream shuffles across two uses of the result.
    first_values = [
        first(name).alias(name) for name in requests.drop("request_seq").columns
    ]
    return blanks_as_null(
        requests.groupBy("request_seq").agg(*first_values).select(*requests.columns)
    )


def fill_missing_tokens(requests: DataFrame, secret: str | None = None) -> DataFrame:
    """Generate a token for every reserve that lacks one, for sources that do not supply their own.

    The token is a hash of ``secret``, the pool and the request's sequence number, so it is stable
    across task retries but cannot be derived without ``secret``. By default, a random secret is
    generated for this call and not stored.
    """
    secret = secret or secrets.token_hex()
    digest = (
        f"sha2(concat_ws(':', {string_literal(secret)}, pool_id, request_seq), 256)"
    )
    needs_token = f"{IS_RESERVE} AND {empty_as_null('idr')} IS NULL"
    token_expr = f"if({needs_token}, upper(left({digest}, {TOKEN_LENGTH})), idr)"
    return requests.withColumn("idr", expr(token_expr))


def validate_requests(requests: DataFrame, pattern: str = PESEL_PATTERN) -> DataFrame:
    """Normalize requests and set ``is_malformed`` where a non-empty PESEL fails ``pattern``."""
    is_malformed = expr(f"{full_match('pesel', pattern)} IS FALSE")
    return normalize_requests(requests).withColumn("is_malformed", is_malformed)


def with_status(
    requests: DataFrame, *, succeeded: str, pool_full: str, no_pool: str
) -> DataFrame:
    """Add ``status`` and ``error_msg`` to normalized requests, based on the given SQL predicates.

    The token of a rejected reserve is set to null, since no ticket was issued for it.
    """
    conditions = {
        "malformed": IS_MALFORMED,
        "no pool": no_pool,
        "succeeded": succeeded,
        "pool full": pool_full,
        "no person": "pesel IS NULL",
        "otherwise": "true",
    }
    when_clauses = " ".join(
        f"WHEN op = '{op}' AND ({conditions[condition_name]}) THEN {rule_index}"
        for rule_index, (op, condition_name, _, _) in enumerate(_DECISIONS)
    )
    statuses = ", ".join(str(status) for _, _, status, _ in _DECISIONS)
    messages = ", ".join(
        string_literal(message) if message else "NULL"
        for _, _, _, message in _DECISIONS
    )
    status_expr = f"array({statuses})[_line]"
    outcome_columns = {
        "status": expr(status_expr),
        "idr": expr(f"if({IS_CANCEL} OR {status_expr} = {SUCCESS}, idr, NULL)"),
        "error_msg": expr(f"array({messages})[_line]"),
    }
    return (
        requests.withColumn("_line", expr(f"CASE {when_clauses} END"))
        .withColumns(outcome_columns)
        .drop("_line")
    )
