"""Check that stale rate detection scales its partition count with the input size."""

from fxlake import session
from fxlake.analytics.quality import detect_stale_rates
from fxlake.schemas import WAREHOUSE_SCHEMA
from tests.support import assert_rows, get_executed_plan, march, table


def test_partitions_scale_with_row_count_without_per_streak_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    rates = [1.0] * 5 + [2.0] * 4 + [3.0] + [1.0] * 6
    rows = [
        (march(day), "A", code, rate)
        for code in "BCD"
        for day, rate in enumerate(rates, 1)
    ]
    stale_df = detect_stale_rates(table(WAREHOUSE_SCHEMA, rows))
    expected_streaks = [
        (march(1), march(5), 5, 1.0, False),
        (march(11), march(16), 6, 1.0, True),
    ]
    assert_rows(
        stale_df,
        [("A", code, *streak) for code in "BCD" for streak in expected_streaks],
    )
    assert stale_df.rdd.getNumPartitions() >= 24
    assert "Aggregate" not in get_executed_plan(stale_df).partition("Window")[0]
