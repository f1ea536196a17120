"""Check that skew-aware operators match brute-force results and split skewed groups."""

from datetime import timedelta
from itertools import zip_longest
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxlake.functions.dates import weekdays_between
from fxlake.operators.as_of import join_as_of_date, join_as_of_timestamp
from fxlake.operators.grouping import (
    null_safe_join,
    compute_order_statistics,
    repeat_rows,
    with_next_value,
)
from tests.support import (
    assert_rows,
    at,
    get_executed_plan,
    march,
    session_settings,
    table,
)

TINY_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def test_join_with_aggregate_splits_skewed_partition(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 50_000, numPartitions=8).withColumn("key", skewed_key)
    with session_settings(spark, TINY_PARTITION_CONF):
        assert "skew=true" in get_executed_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        table("row string, n bigint", [("hot", 1005), ("none", 0)]), "n", chunk=10
    )
    assert_rows(repeated_df, [("hot",)] * 1005)
    assert repeated_df.select(F.spark_partition_id()).distinct().count() > 4


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), max_size=30))
def test_order_statistics_are_exact(spark, generated_values):
    near_equal_values = [1 + i % 7 * 1e-12 for i in range(40)]
    groups = {
        "drawn": [0.0, *generated_values],
        None: near_equal_values,
        "one": [-5e-324],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranks = {
        "low": lambda n: F.lit(1),
        "middle": lambda n: F.ceil(n / 2),
        "high": lambda n: n,
    }
    assert_rows(
        compute_order_statistics(
            table("key string, value double", rows), ["key"], "value", ranks
        ),
        [
            (key, len(v), min(v), sorted(v)[(len(v) - 1) // 2], max(v))
            for key, v in groups.items()
        ],
    )


def _generate_timestamps(rng, count):
    burst_starts = [at(12), at(12, 0, 9), at(12, 6, 59), at(40)]
    return [
        rng.choice(burst_starts) + timedelta(seconds=rng.randrange(90))
        for _ in range(count)
    ]


def test_with_next_value_links_rows_within_and_across_time_buckets(spark):
    series = {
        key: sorted(set(_generate_timestamps(Random(n), n)))
        for key, n in [("a", 1), ("b", 80)]
    }
    df = table(
        "key string, time timestamp", [(k, t) for k in series for t in series[k]]
    )
    expected = [
        (k, *interval)
        for k in series
        for interval in zip_longest(series[k], series[k][1:])
    ]
    assert_rows(with_next_value(df, ["key"], "time", F.col("time")), expected)


def test_join_as_of_timestamp_matches_brute_force(spark):
    rng = Random(1)
    history = [
        (rng.choice("ab"), time, rng.randrange(9))
        for time in _generate_timestamps(rng, 60)
    ]
    history += [(key, time, 9) for key, time, _ in history[:10]]
    lookup_times = [*_generate_timestamps(rng, 150), at(1), at(30), None]
    lookups = [(rng.choice("abc"), time) for time in lookup_times]
    lookups += [(None, at(50)), *(row[:2] for row in history)]

    def get_value_as_of(key, time):
        candidates = [
            (t, value) for k, t, value in history if k == key and time and t <= time
        ]
        return max(candidates)[1] if candidates else None

    left_df = table("key string, time timestamp", lookups)
    history_df = table("key string, time timestamp, value int", history)
    joined_df = join_as_of_timestamp(left_df, history_df, ["key"], "time")
    assert_rows(joined_df, [(*row, get_value_as_of(*row)) for row in lookups])


def test_join_as_of_date_uses_latest_value_with_unbounded_lookback(spark):
    history_df = table(
        "key string, date date, value int", [("a", march(-900), 1), ("a", march(5), 2)]
    )
    value_by_date = {
        march(-901): None,
        march(4): 1,
        march(5): 2,
        march(900): 2,
        None: None,
    }
    left_df = table(
        "key string, date date",
        [(key, day) for key in ("a", "a", None) for day in value_by_date],
    )
    expected = [("a", *entry) for entry in value_by_date.items()] * 2 + [
        (None, day, None) for day in value_by_date
    ]
    assert_rows(join_as_of_date(left_df, history_df, ["key"]), expected)


def test_weekdays_between_matches_brute_force(spark):
    day_ranges = [
        (start, start + n) for start in [*range(1, 8), -30_000] for n in range(1, 17)
    ]
    rows = [
        (
            march(start),
            march(end),
            sum(march(day).weekday() < 5 for day in range(start + 1, end)),
        )
        for start, end in day_ranges
    ]
    dates_df = table("start date, end date, counted int", rows)
    assert_rows(
        dates_df.withColumn("counted", weekdays_between(F.col("start"), F.col("end"))),
        rows,
    )
