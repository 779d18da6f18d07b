"""Explicit schemas for all input tables. Schemas are never inferred from files."""

_NUMBER_TYPE = "DECIMAL(38,10)"
_SALE_DDL = "id BIGINT, dt TIMESTAMP_NTZ, prac_id BIGINT, wartosc DECIMAL(18,2)"
_EMPLOYEE_DDL = "id BIGINT, imie STRING, nazwisko STRING, reg_id BIGINT"
_REQUEST_DDL = (
    "request_seq BIGINT, pool_id BIGINT, requested_at TIMESTAMP_NTZ, op STRING,"
    " pesel STRING, idr STRING, batch_no INT"
)

FACT_DDL = f"id_fact BIGINT, col_v1 STRING, col_n1 {_NUMBER_TYPE}, col_d1 TIMESTAMP_NTZ"
FACT_KEYS = ("id_fact",)
# Sentinel values that represent null in the published fact comparison.
FACT_PLACEHOLDERS = {
    "col_v1": "#NULL#",
    "col_n1": -999999999999,
    "col_d1": "1900-01-01 00:00:00",
}

# Maximum string lengths, in code points.
FACT_TEXT_LENGTH = 100
NAME_LENGTH = 50
PESEL_LENGTH = 11
TOKEN_LENGTH = 32

WIDE_KEYS = ("id_fact", "sub_no")
WIDE_TEXT_COLUMNS = tuple(f"col_v{number}" for number in range(1, 9))
WIDE_NUMBER_COLUMNS = tuple(f"col_n{number}" for number in range(1, 9))
WIDE_TIME_COLUMNS = tuple(f"col_d{number}" for number in range(1, 5))

SCHEMAS = {
    # Snapshots. A pack is a full snapshot of a fact table; the feed is the next pack, as raw text.
    "fact_history": f"id_pack BIGINT, {FACT_DDL}",
    "fact_wide": ", ".join(
        [
            "id_pack BIGINT, id_fact BIGINT, sub_no BIGINT",
            *(f"{name} STRING" for name in WIDE_TEXT_COLUMNS),
            *(f"{name} {_NUMBER_TYPE}" for name in WIDE_NUMBER_COLUMNS),
            *(f"{name} TIMESTAMP_NTZ" for name in WIDE_TIME_COLUMNS),
            "col_f1 DOUBLE, col_b1 BOOLEAN, col_a1 ARRAY<STRING>",
            "col_s1 STRUCT<uom: STRING, qty: INT>",
        ]
    ),
    "fact_feed": "line_no BIGINT, id_fact BIGINT, col_v1 STRING, col_n1 STRING, col_d1 STRING",
    # Reservations. A pool is one event, pesel a personal identifier and idr a ticket token.
    "res_config": "pool_id BIGINT, max_reservations BIGINT, current_reservations BIGINT",
    "res_reservation": "idr STRING, pool_id BIGINT, pesel STRING, created_at TIMESTAMP_NTZ",
    "res_attempt": (
        "attempt_id BIGINT, pool_id BIGINT, pesel STRING, status INT, idr STRING,"
        " attempt_at TIMESTAMP_NTZ, error_msg STRING"
    ),
    "res_request": _REQUEST_DDL,
    "res_call": f"{_REQUEST_DDL}, source STRING",
    # Sales: regions (regiony), employees (pracownicy) and their sales (sprzedaz).
    "regiony": "id BIGINT, nazwa STRING",
    "pracownicy": _EMPLOYEE_DDL,
    "pracownicy_feed": f"line_no BIGINT, {_EMPLOYEE_DDL}",
    "sprzedaz": _SALE_DDL,
    "sprzedaz_feed": f"change_seq BIGINT, op STRING, {_SALE_DDL}, batch_no INT",
    # Order schema, limited to the columns that are used.
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ",
    "lineitem": "l_orderkey BIGINT, l_linenumber INT",
}
