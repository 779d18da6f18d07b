"""Tests that a stream fails on an input file with a renamed column. Identifiers are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import box_office
from tallyhouse.operators.sales.model import normalize_sales
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.admission import start_admission
from tallyhouse.streaming.landing import LandingZone
from tallyhouse.streaming.sales import MONTHLY_SALES, start_monthly_sales
from tests.reservations.model import Scenario, person, reserve
from tests.sales.samples import make_sales_dfs
from tests.support import make_arrow_table, assert_rows_equal, reopen_store


def write(path, table_name, rows, renamed=None):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows).rename_columns(
            {renamed: "x"} if renamed else {}
        ),
        path,
    )


def test_admission_stream_fails_on_schema_mismatch_until_file_is_corrected(
    spark, store, tmp_path
):
    box_office.initialize_reservations(
        store, *Scenario([], [(1, 5, 0)], []).frames(spark)[1:]
    )
    landing = LandingZone(spark, str(tmp_path / "landing"), "res_request")

    def read_decisions():
        return box_office.read_request_decisions(reopen_store(store)).select(
            "request_seq", "status"
        )

    for index, column in enumerate(("pesel", "op")):
        write_args = tmp_path / f"landing/{index}/part.parquet", "res_request"
        write(*write_args, [reserve(index, person(index))], renamed=column)
        with pytest.raises(
            StreamingQueryException, match=f"{column} is missing from .*/{index}/"
        ):
            start_admission(reopen_store(store), landing.stream()).awaitTermination()
        assert read_decisions().count() == index

        write(*write_args, [reserve(index, person(index))])
        start_admission(reopen_store(store), landing.stream()).awaitTermination()
    assert_rows_equal(read_decisions(), [(0, 0), (1, 0)])


@pytest.mark.parametrize("column", ["wartosc", "dt"])
def test_schema_mismatch_does_not_corrupt_aggregation_state(
    spark, store, tmp_path, column
):
    def run_sales_stream():
        sales_df = normalize_sales(stream_table(spark, str(tmp_path), "sprzedaz"))
        start_monthly_sales(
            reopen_store(store), sales_df, make_sales_dfs(spark)[1]
        ).awaitTermination()

    sales_rows = [(1, datetime(2024, 2, 5), 1, 500)]
    bad_path = tmp_path / "sprzedaz.parquet/bad.parquet"
    write(bad_path, "sprzedaz", sales_rows, renamed=column)
    with pytest.raises(StreamingQueryException, match=f"{column} is missing"):
        run_sales_stream()
    assert not reopen_store(store).has(MONTHLY_SALES)

    bad_path.unlink()
    write(bad_path.with_name("good.parquet"), "sprzedaz", sales_rows)
    run_sales_stream()
    assert_rows_equal(
        reopen_store(store).read(MONTHLY_SALES), [(1, "2024-02", 1, 500, 500, 500)]
    )
