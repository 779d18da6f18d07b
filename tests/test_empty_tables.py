"""Tests that no job fails on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from tallyhouse.plans import get_named_queries
from tests.awkward import write_tables


def test_queries_return_only_totals_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    queries = get_named_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, data_dir).collect()), queries.values()
        )
    nonzero_counts = {
        name: row_count for name, row_count in zip(queries, row_counts) if row_count
    }
    assert nonzero_counts == {
        "applicants_estimate": 1,
        "region_monthly_rollup": 13,
        "run_all_jobs": 7,
    }
