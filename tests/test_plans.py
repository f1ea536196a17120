"""Check the physical plan properties that the library relies on to scale."""

import re

import pytest

from fxlake.operators.payloads import parse_payloads
from fxlake.plans.validate import extract_validated_quotes
from fxlake.queries import cleaning, feeds, files, maintenance, quality, rates, returns
from fxlake.sources.csv_files import parse_multiline_quotes, read_zone_lines
from fxlake.sources.datasets import read_table
from tests.support import get_dataset_path, get_executed_plan, session_settings

EXPECTED_SHUFFLE_COUNTS = {
    cleaning.clean_quotes: 1,
    quality.inverse_rate_check: 1,
    rates.pivot_rates_wide: 1,
    quality.frozen_rates: 2,
    rates.fill_daily_rates: 2,
    returns.rate_drawdowns: 2,
    returns.rolling_rate_stats: 2,
    returns.smoothed_rates: 2,
    feeds.feed_bias: 5,
}


def get_query_plan(spark, query):
    return get_executed_plan(query(spark, get_dataset_path("sf0.001")))


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_number_of_shuffles(spark, query):
    assert (
        get_query_plan(spark, query).count("Exchange ")
        == EXPECTED_SHUFFLE_COUNTS[query]
    )


def test_validation_parses_and_shuffles_once_without_python_udfs(spark):
    bodies_df = read_table(spark, get_dataset_path("sf0.001"), "feed_responses").select(
        "run_date", "body"
    )
    plan = get_executed_plan(extract_validated_quotes(parse_payloads(bodies_df)))
    # Flat payloads use the struct parser; others use the map parser once at each of two levels.
    assert (plan.count("from_json(StructField"), plan.count("from_json(MapType")) == (
        1,
        2,
    )
    assert plan.count("Exchange ") == 1
    assert "Python" not in plan


def test_parsed_csv_is_not_rescanned_or_reparsed(spark):
    lines_df = read_zone_lines(
        files.write_rate_files(spark, get_dataset_path("sf0.001"))
    )
    assert not re.search(
        "from_csv|FileScan text", get_executed_plan(parse_multiline_quotes(lines_df))
    )


def test_semi_join_prunes_history_to_requested_pairs_before_sort(spark):
    assert (
        "LeftSemi"
        in get_query_plan(spark, rates.convert_payments).partition("Window")[2]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(spark, rates.pivot_rates_wide)
        assert "GreaterThan(rate,0.0)" in plan and "In(currency" in plan
        assert "struct<base:string,currency:string>" in get_query_plan(
            spark, feeds.approx_frequent_pairs
        )


def test_intraday_join_scans_quotes_once(spark):
    plan = get_query_plan(spark, rates.convert_payments_intraday)
    assert len(re.findall("FileScan.*received_at", plan)) == 1


def test_reconciliation_filters_out_matching_days_before_row_shuffles(spark):
    plan = get_query_plan(spark, maintenance.reconcile_mirror)
    above_day_filter, _, below_day_filter = plan.partition("LeftSemi")
    assert above_day_filter.count("Exchange ") == 2
    assert re.findall(
        r"Exchange hashpartitioning\(date#\d+, (\w+)", below_day_filter
    ) == ["8"]


def test_top_movers_applies_window_group_limit_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(spark, returns.top_movers)
    )


def test_run_date_range_scan_prunes_partitions(spark):
    input_files = files.scan_run_dates(spark, get_dataset_path("sf0.001")).inputFiles()
    days = {int(re.search(r"run_date=2024-03-(\d\d)", file)[1]) for file in input_files}
    assert days == set(range(14, 21))
