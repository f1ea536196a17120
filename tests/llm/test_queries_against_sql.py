"""Check that each corpus query expressible in SQL returns the same rows as its reference SQL."""

import duckdb
import pytest

from fxlake.llm import queries
from tests.support import assert_tables_equal, get_dataset_path

SQL_BY_QUERY = {
    queries.near_duplicate_classes: queries.NEAR_DUPLICATE_CLASSES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_sample_data(spark, query):
    data_dir = get_dataset_path("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)
