"""Test every report on small inputs against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from fxlake import schemas
from fxlake.analytics import feeds, intraday, payments, quality, rates, returns
from tests.support import NAN, assert_rows, at, march, make_snapshot_json, table

pytestmark = pytest.mark.usefixtures("spark")

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)
LN2 = math.log(2)


def make_warehouse_df(*rows):
    """Build warehouse rates from ``(day, pair, rate)`` tuples, where a pair is two letters."""
    schema = "date date, base string, currency string, rate double"
    return table(schema, [(march(day), *pair, float(rate)) for day, pair, rate in rows])


def make_rate_series_df(**rates_by_pair):
    return make_warehouse_df(
        *(
            (day, pair, rate)
            for pair, series in rates_by_pair.items()
            for day, rate in enumerate(series, 1)
        )
    )


def make_payments_df(*rows):
    """Build payments from ``(id, time, currency, amount)`` tuples for one account with base A."""
    return table(
        schemas.PAYMENT_SCHEMA,
        [
            (payment_id, 7, ts, "A", currency, Decimal(amount))
            for payment_id, ts, currency, amount in rows
        ],
    )


def make_quotes_df(*rows):
    """Build raw quotes for the pair AB from ``(source, time, rate)`` tuples."""
    quotes = [
        (march(1), source, ts, str(ts), "A", "B", str(rate))
        for source, ts, rate in rows
    ]
    return table(schemas.RAW_QUOTE_SCHEMA, quotes)


def make_responses_df(*rows):
    """Build responses from ``(day, source, body)`` tuples; row i has ID i and i seconds of latency."""
    responses = [
        (i, march(day), source, at(day, seconds=i), 200, body)
        for i, (day, source, body) in enumerate(rows)
    ]
    return table(schemas.RESPONSE_SCHEMA, responses)


def make_requests_df(*rows):
    return table(
        schemas.REQUEST_SCHEMA,
        [(i, march(day), source, at(day)) for i, (day, source) in enumerate(rows)],
    )


def assert_rows_close(actual_df, expected):
    assert [tuple(row) for row in sorted(actual_df.collect())] == list(
        map(pytest.approx, expected)
    )


def test_coverage_gaps_count_weekdays_only():
    result_df = quality.find_coverage_gaps(
        make_warehouse_df((1, "AB", 1), (4, "AB", 1), (7, "AB", NAN), (12, "AB", 1))
    )
    assert_rows(result_df, [("A", "B", march(4), march(12), 5)])


def test_rate_spikes_exclude_ratios_at_threshold_and_use_interpolated_median():
    result_df = quality.detect_rate_spikes(
        make_rate_series_df(AB=[20, 20, 25, 16, 20], AC=[1, 3])
    )
    assert_rows(
        result_df, [(march(1), "A", "C", 1, 2, 0.5), (march(2), "A", "C", 3, 2, 1.5)]
    )


def test_stale_rates_require_five_consecutive_equal_values():
    result_df = quality.detect_stale_rates(
        make_rate_series_df(AB=[1] * 4 + [2] * 5, AC=[3] * 5 + [4], AA=[1] * 9)
    )
    expected = [("A", "B", march(5), march(9), 5, 2, True)]
    assert_rows(result_df, [*expected, ("A", "C", march(1), march(5), 5, 3, False)])


def test_inverse_mismatches_exclude_round_trips_at_tolerance():
    result_df = quality.find_inverse_mismatches(
        make_rate_series_df(AB=[1.005, 0.995, 1.006, 9], BA=[1, 1, 1])
    )
    assert_rows(result_df, [(march(3), "A", "B", 1.006, 1, 1.006)])


def test_float_precision_loss():
    rows = [(None, "A", "B", rate) for rate in (0.5, 2.0**24 + 1, 1e39, 1e-50, NAN)]
    result_df = quality.measure_float_precision_loss(
        table(schemas.TYPED_QUOTE_SCHEMA, rows)
    )
    assert_rows(result_df, [("A", 4, 3, 1, 1, 1 / (2**24 + 1))])


def test_currency_catalog_normalizes_codes():
    currencies_df = table(
        schemas.CURRENCY_SCHEMA, [("A", "crown", None), ("Z", "unused", None)]
    )
    result_df = quality.build_currency_catalog(
        make_warehouse_df((1, "AB", 1), (3, "Ba", 1), (2, "B ", 1)), currencies_df
    )
    date_range = march(1), march(3)
    assert_rows(
        result_df,
        [("A", "crown", 2, 1, 1, *date_range), ("B", None, 1, 2, 1, *date_range)],
    )


def test_latest_forward_filled_and_monthly_rates():
    rates_df = make_warehouse_df(
        (0, "AB", 1), (1, "AB", 2), (1, "AB", 6), (3, "AB", 4), (1, "AC", 5)
    )
    assert_rows(
        rates.latest_rates(rates_df),
        [("A", "B", march(3), 4, 0), ("A", "C", march(1), 5, 2)],
    )
    rates_df = rates_df.filter("currency = 'B'")
    expected_daily = [
        (march(0), 1, False),
        (march(1), 6, False),
        (march(2), 6, True),
        (march(3), 4, False),
    ]
    assert_rows(
        rates.forward_fill_daily_rates(rates_df).select("date", "rate", "filled"),
        expected_daily,
    )
    expected_monthly = [
        (date(2024, 2, 1), 1, 1, 1, 1, 1, 1),
        (march(1), 2, 5, 6, 4, 4, 6),
    ]
    assert_rows(
        rates.aggregate_monthly_rates(rates_df).drop(*schemas.PAIR_KEY),
        expected_monthly,
    )


def test_pivoted_and_rebased_rates():
    rates_df = make_rate_series_df(AB=[2], AC=[8], BC=[5], DC=[7])
    expected_pivoted = [("A", 2, 8), ("B", None, 5), ("D", None, 7)]
    assert_rows(rates.pivot_rates(rates_df, ["B", "C"]).drop("date"), expected_pivoted)
    expected_rebased = [("A", "A", 0.5), ("A", "C", 4), ("B", "C", 5)]
    assert_rows(rates.rebase_rates(rates_df, "B").drop("date"), expected_rebased)


def test_revision_history_ignores_unchanged_rates():
    rows = [
        (march(run_day), at(1), "A", "B", rate)
        for run_day, rate in enumerate([1.0, 1.0, 2.0, 1.0], 1)
    ]
    result_df = rates.build_revision_history(
        table(schemas.BATCH_QUOTE_SCHEMA, rows)
    ).drop(*schemas.DAILY_KEY)
    expected = [
        (1, 1, march(1), march(3)),
        (2, 2, march(3), march(4)),
        (3, 1, march(4), None),
    ]
    assert_rows(result_df, expected)


def test_top_movers_break_ties_by_pair():
    rates_df = make_rate_series_df(
        BA=[1, 2], AC=[2, 4], AB=[3, 6], AD=[4, 1], AE=[5, 5]
    )
    expected = [
        ("up", 1, "A", "B", 2),
        ("up", 2, "A", "C", 2),
        ("down", 1, "A", "D", 0.25),
    ]
    assert_rows(returns.find_top_movers(rates_df, places=2).drop("date"), expected)


def test_rolling_window_spans_exactly_30_days():
    result_df = returns.compute_rolling_stats(
        make_warehouse_df((1, "AB", 1), (30, "AB", 2), (31, "AB", 16))
    )
    expected = [
        (1, 1, 1, 1, None),
        (2, 1.5, 1, 2, None),
        (2, 9, 2, 16, math.sqrt(2) * LN2),
    ]
    assert_rows_close(result_df.drop(*schemas.DAILY_KEY), expected)


def test_max_drawdown_and_recovery_date():
    result_df = returns.compute_max_drawdowns(
        make_rate_series_df(AB=[4, 3, 8, 2, 7, 8], AC=[2, 1], AD=[1, 2])
    ).drop("base")
    expected = [
        ("B", march(3), march(4), 0.75, march(6)),
        ("C", march(1), march(2), 0.5, None),
    ]
    assert_rows(result_df, expected)


def test_smoothed_rates():
    result_df = returns.compute_smoothed_rates(
        make_rate_series_df(AB=[4, 8, 8]), decay=0.75
    ).drop(*schemas.DAILY_KEY)
    assert_rows_close(result_df, [(4, None), (5, LN2), (5.75, math.sqrt(0.75) * LN2)])


def test_rate_trends_require_ten_days():
    result_df = returns.rate_trends(
        make_rate_series_df(AB=[2**n for n in range(10)], AC=[3] * 10, AD=[3] * 9)
    )
    assert_rows_close(
        result_df, [("A", "B", 10, LN2, 512, 1), ("A", "C", 10, 0, 3, None)]
    )


def test_correlations_require_twenty_overlapping_returns():
    rates_df = make_rate_series_df(
        AB=[1, 2] * 10 + [1], AC=[2, 1] * 10 + [2], AD=[1, 2] * 10
    )
    currencies_df = table(
        schemas.CURRENCY_SCHEMA, [(code, code, None) for code in "BCD"]
    )
    assert_rows_close(
        returns.compute_return_correlations(rates_df, currencies_df),
        [("A", "B", "C", 20, -1)],
    )


def test_conversion_uses_latest_rate_as_of_payment_date():
    rows = [
        (1, at(1, 23, 59), "B", 8),
        (2, at(2), "B", 8),
        (3, at(4), "B", 8),
        (4, None, "A", 8),
    ]
    rates_df = make_warehouse_df((2, "AB", 2), (5, "AB", 4))
    expected = [
        (1, None, None, None),
        (2, march(2), 2, 4),
        (3, march(2), 2, 4),
        (4, None, 1, 8),
    ]
    assert_rows(
        payments.convert_payments(make_payments_df(*rows, *rows), rates_df), expected
    )
    unpriced_df = payments.find_unpriced_pairs(make_payments_df(*rows, *rows), rates_df)
    assert_rows(unpriced_df, [("A", "B", march(2), 1, march(1), march(1))])


def test_cross_rate_prefers_direct_quote_over_inverse():
    rates_df = make_rate_series_df(RA=[3], AR=[9], BR=[0.25])
    payments_df = make_payments_df((1, at(1), "B", 8), (2, at(1), "R", 8))
    assert_rows(
        payments.convert_through_reserve(payments_df, rates_df, "R"),
        [(1, 3, 4, 6), (2, 3, 1, 24)],
    )


def test_intraday_conversion_accepts_quote_exactly_24_hours_old():
    payments_df = make_payments_df(
        (1, at(2), "B", 8), (2, at(2, seconds=1e-6), "B", 8), (3, at(3), "B", 8)
    )
    result_df = payments.convert_intraday(
        payments_df, make_quotes_df(("s", at(1), 2), ("s", at(3), 4))
    )
    assert_rows(result_df, [(1, at(1), 2, 4), (2, None, None, None), (3, at(3), 4, 2)])


def test_revalues_months_without_payments():
    payments_df = make_payments_df((1, at(-40), "B", 8), (2, at(10), "B", -8))
    rates_df = make_warehouse_df((-45, "AB", 2), (0, "AB", 4), (20, "AB", 8))
    balances_df = payments.revalue_balances(payments_df, rates_df).drop(
        "account_id", *schemas.PAIR_KEY
    )
    assert_rows(
        balances_df, [(JANUARY, 8, 2, 4), (FEBRUARY, 8, 4, 2), (MARCH, 0, 8, 0)]
    )
    gains_df = payments.compute_exchange_gains(payments_df, rates_df).drop(
        "account_id", *schemas.PAIR_KEY
    )
    assert_rows(
        gains_df, [(JANUARY, 0, 4, 0, 4), (FEBRUARY, 4, 0, -2, 2), (MARCH, 2, -2, 0, 0)]
    )


def test_exchange_gain_is_zero_for_constant_rate_and_null_for_unpriced_payment():
    payments_df = make_payments_df(
        (1, at(5), "B", "0.10"), (2, at(6), "B", "0.20"), (3, at(1), "C", 6)
    )
    gains_df = payments.compute_exchange_gains(
        payments_df, make_warehouse_df((2, "AB", 1), (2, "AC", 3))
    )
    result_df = gains_df.select("currency", "exchange_gain", "closing_value")
    assert_rows(result_df, [("B", 0, 0.3), ("C", None, 2)])


def test_added_revised_and_removed_rates_restate_payments():
    payments_df = make_payments_df(
        *((i, at(9), currency, 8) for i, currency in enumerate("BCDEF")),
        (0, at(9), "B", 8)
    )
    old_rates_df = make_rate_series_df(AB=[2], AC=[2], AE=[2])
    new_rates_df = make_rate_series_df(AB=[2, 4], AD=[8], AE=[1, 2])
    result_df = payments.restate_payments(payments_df, old_rates_df, new_rates_df).drop(
        "account_id", "base"
    )
    assert_rows(result_df, [(0, 2, 4, -2), (1, 2, None, -4), (2, None, 8, 1)])


def test_quotes_conflict_only_when_rates_differ_numerically_within_feed():
    quotes_df = make_quotes_df(
        ("s", at(1), "2"), ("s", at(1), "2.0"), ("t", at(1), "2"), ("t", at(1), "3")
    )
    assert_rows(
        intraday.find_conflicting_quotes(quotes_df), [("t", at(1), "A", "B", 2, 2, 3)]
    )


def test_consensus_rate_and_feed_bias_with_even_feed_count():
    closing_rates = {"p": 98, "q": 99, "r": 101, "s": 150}
    quotes_df = make_quotes_df(
        ("s", at(1), 5),
        *((source, at(1, 9), rate) for source, rate in closing_rates.items())
    )
    assert_rows(
        intraday.compute_consensus_rates(quotes_df),
        [(march(1), "A", "B", 4, 100, 98, 150, 2)],
    )
    expected_biases = [("p", 1, 0.98), ("q", 1, 0.99), ("r", 1, 1.01), ("s", 1, 1.5)]
    assert_rows(intraday.feed_bias(quotes_df), expected_biases)


def test_time_weighted_rates_weight_quotes_by_duration():
    quotes_df = make_quotes_df(
        ("s", at(1, 12), 1), ("t", at(1, 12), 2), ("s", at(1, 21), 6)
    )
    assert_rows(
        intraday.compute_time_weighted_rates(quotes_df),
        [(march(1), "A", "B", 2, at(1, 12), 3)],
    )


def test_snapshot_classification_field_profile_and_attempt_counts():
    # The last body is intentionally truncated.
    responses_df = make_responses_df(
        (1, "s", '{"rates": {"B": 1}}'), (2, "s", '{"rates": {}}'), (2, "s", "{")
    )
    classified_df = feeds.classify_snapshots(responses_df).select("verdict", "entries")
    assert_rows(classified_df, [("usable", 1), ("skipped", 0), ("corrupt", 0)])
    expected_fields = [
        ("top", "rates", "object", 2, march(2)),
        ("rates", "B", "number", 1, march(1)),
    ]
    assert_rows(
        feeds.profile_snapshot_fields(responses_df).drop("source", "first_run"),
        expected_fields,
    )
    assert_rows(
        feeds.count_attempts(responses_df),
        [(march(1), "s", 1, 1), (march(2), "s", 2, 0)],
    )


def test_currency_changes_skip_unusable_snapshots():
    rates_by_day = {1: {"B": 1, "C": 1}, 2: {}, 3: {"C": 1, "D": 1}}
    responses_df = make_responses_df(
        *(
            (day, "s", make_snapshot_json(day, entries))
            for day, entries in rates_by_day.items()
        )
    )
    expected = [
        ("s", march(3), march(1), "D", "added"),
        ("s", march(3), march(1), "B", "removed"),
    ]
    assert_rows(feeds.detect_currency_set_changes(responses_df), expected)


def test_friday_snapshot_is_not_stale_until_monday():
    snapshot_dates = {0: march(1), 1: march(1), 3: march(1), 4: march(1), 5: "pending"}
    responses_df = make_responses_df(
        *(
            (day, "s", make_snapshot_json(snapshot_date, {}))
            for day, snapshot_date in snapshot_dates.items()
        )
    )
    expected = [
        (-1, "ahead"),
        (0, "fresh"),
        (2, "weekend"),
        (3, "stale"),
        (None, "undated"),
    ]
    assert_rows(
        feeds.compute_snapshot_freshness(responses_df).select("lag_days", "verdict"),
        expected,
    )


def test_missing_runs_and_reliability():
    requests_df = make_requests_df((1, "s"), (2, "s"), (4, "s"), (4, "s"), (2, "s"))
    valid_body = make_snapshot_json(1, {})
    responses_df = make_responses_df(
        (1, "s", valid_body),
        (2, "s", "busy"),
        (4, "s", valid_body),
        (4, "s", valid_body),
    )
    assert_rows(
        feeds.find_missing_runs(requests_df, responses_df),
        [("s", march(2), march(3), 2, 2)],
    )
    assert_rows(
        feeds.compute_feed_reliability(requests_df, responses_df),
        [("s", 5, 1, 0, 3, 1, 1, 3)],
    )


def test_duplicate_feed_is_matched_to_alphabetically_first_feed():
    body, reordered_body, different_body = (
        make_snapshot_json(1, entries)
        for entries in ({"B": 1, "C": 2}, {"C": 2, "B": 1}, {"B": 3})
    )
    responses_df = make_responses_df(
        (1, "t", body),
        (1, "s", reordered_body),
        (2, "t", different_body),
        (2, "s", body),
    )
    assert_rows(feeds.find_duplicate_feeds(responses_df), [("t", "s", 1, 2)])
