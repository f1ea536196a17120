"""Check that duplicate quotes are counted in partitions of bounded size."""

from fxlake import session
from fxlake.operators.cleaning import classify_quotes
from tests.support import assert_rows, get_executed_plan, table


def test_partitions_scale_with_row_count_and_hot_key_is_preaggregated(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 3)
    rows = [(None, "na")] * 40 + [("2024-03-01", str(n)) for n in range(1, 21)]
    classified_df = classify_quotes(table("date string, rate string", rows))
    valid_rows = [(*row, 1, "kept") for row in rows[40:]]
    assert_rows(classified_df, [(None, "na", 40, "missing"), *valid_rows])
    assert classified_df.rdd.getNumPartitions() >= 20
    assert (
        get_executed_plan(classified_df)
        .partition("Exchange ")[2]
        .count("partial_count")
        == 1
    )
