"""Check that approximate aggregations stay within their error bounds."""

import pytest
from pyspark.sql import functions as F

from fxlake.analytics.intraday import find_frequent_pairs
from fxlake.queries import feeds
from tests.support import get_dataset_path, run_duckdb_query, table

QUOTES_WITH_CODES_SQL = (
    "(FROM raw_quotes WHERE base IS NOT NULL AND currency IS NOT NULL)"
)


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_data):
    return (
        awkward_data if request.param == "awkward" else get_dataset_path(request.param)
    )


def query_exact_rows(query, data_dir):
    return [
        tuple(row.values()) for row in run_duckdb_query(query, data_dir).to_pylist()
    ]


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    period_starts = {
        "day": "run_date",
        "week": "date_trunc('week', run_date)::DATE",
        "all": "min(run_date)",
    }
    count_exprs = "count(*), count(DISTINCT (base, currency)), count(DISTINCT source)"
    query = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, {count_exprs} FROM {QUOTES_WITH_CODES_SQL} GROUP BY ALL"
        for grain, start in period_starts.items()
    )
    actual = sorted(feeds.approx_daily_coverage(spark, data_dir).collect())
    for row, expected in zip(
        actual, sorted(query_exact_rows(query, data_dir)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_arrival_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT run_date, list(delay ORDER BY delay) FROM (
            SELECT run_date,
                   (epoch_us(received_at) - epoch_us(TRY_CAST(date AS TIMESTAMPTZ))) / 1e6 AS delay
            FROM raw_quotes)
        WHERE delay IS NOT NULL GROUP BY ALL"""
    actual = sorted(feeds.approx_arrival_delays(spark, data_dir).collect())
    for row, (run_date, delays) in zip(
        actual, sorted(query_exact_rows(query, data_dir)), strict=True
    ):
        assert row[:3] == (run_date, len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            rank_error = min(abs(rank - quantile * len(delays)) for rank in ranks)
            assert rank_error <= 0.001 * len(delays) + 1


def test_frequent_pair_counts_are_within_error_bounds(spark, data_dir):
    count_rows = query_exact_rows(
        f"SELECT base, currency, count(*) FROM {QUOTES_WITH_CODES_SQL} GROUP BY ALL",
        data_dir,
    )
    exact_counts = {row[:2]: row[2] for row in count_rows}
    total = sum(exact_counts.values())
    actual = feeds.approx_frequent_pairs(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        pair for pair in exact_counts if exact_counts[pair] * 1000 >= total
    }
    for row in actual:
        assert row.total == total
        assert exact_counts[row[:2]] * 2000 >= total
        assert abs(row.quotes - exact_counts[row[:2]]) * 4000 <= total


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"often": 5000, "just enough": 1000, "too rare": 499}
    long_tail_df = spark.range(0, 1_000_000 - sum(counts.values()), numPartitions=100)
    codes_df = long_tail_df.select(F.col("id").cast("string").alias("currency")).union(
        table(
            "currency string", [(code,) for code in counts for _ in range(counts[code])]
        )
    )
    actual = find_frequent_pairs(
        codes_df.withColumn("base", F.lit("1:A")).repartition(100)
    ).collect()
    del counts["too rare"]
    assert {row.currency: row.quotes for row in actual} == pytest.approx(
        counts, abs=250
    )
    assert {(row.base, row.total) for row in actual} == {("1:A", 1_000_000)}
