"""Test that streaming jobs produce the same tables in any arrival order and recover from crashes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.queries import sql, streams
from fxlake.queries.loads import warehouse_copy
from fxlake.queries.snapshots import RAW_ZONE_SQL
from fxlake.sources.datasets import read_table
from fxlake.sources.lake import Lake
from fxlake.sources.tables import PartitionedTable
from fxlake.streaming.loads import DateReplacer, OverdueRequests, PayloadValidator
from fxlake.streaming.payments import PaymentTotals
from fxlake.streaming.quotes import (
    CleanQuotes,
    FeedSessions,
    HourlyBars,
    LatestQuotes,
    RateAlerts,
)
from fxlake.streaming.runner import run_until_caught_up, replay
from tests.support import (
    assert_rows,
    assert_tables_equal,
    at,
    get_file_mtimes,
    march,
    run_duckdb_query,
    table,
)


def inject_failure_after(func):
    def call_then_fail(*args):
        func(*args)
        raise RuntimeError("the job died")

    return call_then_fail


@pytest.fixture
def check(spark, folder, awkward_data, monkeypatch):
    """Return a function that streams tables in random order and compares the output with DuckDB.

    The second micro-batch runs three times: the first attempt crashes just after a write, and
    the second succeeds but its checkpoint commit is deleted, forcing a third.
    """

    def run_and_compare(
        job, reference_sql, *table_names, writes=("_overwrite", "replace_partition")
    ):
        input_dfs = [read_table(spark, awkward_data, name) for name in table_names]

        def get_batch(index):
            return [
                [df.filter(F.floor(F.rand(seed) * 3) == index)]
                for seed, df in enumerate(input_dfs)
            ]

        replay(job, folder, *get_batch(0))
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job died"
        ):
            for method_name in writes:
                patch.setattr(
                    PartitionedTable,
                    method_name,
                    inject_failure_after(getattr(PartitionedTable, method_name)),
                )
            replay(job, folder, *get_batch(1))
        input_paths = [
            (folder / f"inbox-{index}").path for index in range(len(input_dfs))
        ]
        stream_dfs = [
            spark.readStream.schema(df.schema).parquet(path)
            for df, path in zip(input_dfs, input_paths)
        ]
        run_until_caught_up(job.writer(*stream_dfs), folder / "checkpoint")
        for commit_file in Path(folder.path, "checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        replay(job, folder, *get_batch(2))
        assert_tables_equal(
            job.read().toArrow(), run_duckdb_query(reference_sql, awkward_data)
        )

    return run_and_compare


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(CleanQuotes, streams.DEDUPLICATED_QUOTES_SQL, id="clean"),
        pytest.param(HourlyBars, streams.HOURLY_BARS_SQL, id="bars"),
        pytest.param(RateAlerts, streams.RATE_JUMPS_SQL, id="alerts"),
        pytest.param(FeedSessions, streams.FEED_SESSIONS_SQL, id="sessions"),
    ],
)
def test_quote_streams(check, folder, job, statement):
    check(job(folder / "table"), statement, "raw_quotes")


@pytest.mark.parametrize(
    ("compact_after", "write"), [(100, "append"), (1, "_overwrite")]
)
def test_latest_quotes_with_and_without_compaction(check, folder, compact_after, write):
    job = LatestQuotes(folder / "table", compact_after)
    check(job, streams.LATEST_QUOTES_SQL, "raw_quotes", writes=[write])


def test_payloads_are_landed_and_counted_exactly_once(check, folder, awkward_data):
    job = PayloadValidator(Lake(folder / "lake"))
    check(job, streams.FEED_QUOTES_SQL, "feed_responses")
    raw_df = job.raw.read().drop("fetched_at")
    assert_tables_equal(raw_df.toArrow(), run_duckdb_query(RAW_ZONE_SQL, awkward_data))
    counts_sql = f"""WITH {sql.RESPONSES_CTE} SELECT count(*) AS responses,
                 count(*) FILTER (NOT (accepted AND usable)) AS skipped FROM responses"""
    totals_df = job.intake.read().agg(
        *(F.sum(name).alias(name) for name in ("responses", "skipped"))
    )
    assert_tables_equal(totals_df.toArrow(), run_duckdb_query(counts_sql, awkward_data))


def test_date_replacer_keeps_latest_run_per_date(spark, check, folder, awkward_data):
    job = DateReplacer(
        warehouse_copy(spark, awkward_data, "stored_rates"), folder / "quarantine"
    )
    check(job, streams.TABLE_AT_LATEST_RUNS_SQL, "batch_quotes")
    null_date_df = read_table(spark, awkward_data, "batch_quotes").filter(
        "date IS NULL"
    )
    assert_rows(job.quarantine.read().drop("batch"), null_date_df.collect())


def test_overdue_requests(check, folder):
    job = OverdueRequests(folder / "table")
    check(job, streams.OVERDUE_REQUESTS_SQL, "fetch_requests", "feed_responses")


def test_payment_totals(spark, check, folder, awkward_data):
    job = PaymentTotals(folder / "table")
    job.use_rates(read_table(spark, awkward_data, "stored_rates"))
    check(job, streams.PAYMENT_TOTALS_SQL, "payments")


def quotes(*ticks):
    rows = [(march(20), "s", ts, str(ts), "A", "B", str(rate)) for ts, rate in ticks]
    return table(schemas.RAW_QUOTE_SCHEMA, rows)


def test_late_quote_retracts_alert(folder):
    job = RateAlerts(folder / "table")
    replay(job, folder, [quotes((at(1), 100), (at(15), 108))])
    assert_rows(job.read().select("previous_rate", "rate"), [(100, 108)])
    replay(job, folder, [quotes((at(8), 104))])
    assert job.read().isEmpty()


def test_late_quote_merges_sessions_across_midnight(folder):
    job = FeedSessions(folder / "table")
    replay(job, folder, [quotes((at(1, 23, 40), 1), (at(2, 0, 40), 1))])
    assert job.read().count() == 2
    replay(job, folder, [quotes((at(2, 0, 10), 1))])
    assert_rows(job.read(), [("s", at(1, 23, 40), at(2, 0, 40), 3)])


def get_rewritten_partitions(job, folder, *batch_dfs):
    """Run one more micro-batch and return the partitions in which it replaced files."""
    mtimes_before = get_file_mtimes((folder / "table").path)
    replay(job, folder, *([df] for df in batch_dfs))
    replaced_files = (
        mtimes_before.items() - get_file_mtimes((folder / "table").path).items()
    )
    return {file.parent.name for file, _ in replaced_files if file.suffix == ".parquet"}


@pytest.mark.parametrize(
    ("job", "days"), [(LatestQuotes, []), (RateAlerts, [3, 5]), (FeedSessions, [3])]
)
def test_late_quote_rewrites_only_affected_partitions(folder, job, days):
    job = job(folder / "table")
    replay(job, folder, [quotes(*((at(day, 9), day) for day in range(1, 42, 2)))])
    rewritten_partitions = get_rewritten_partitions(
        job, folder, quotes((at(3, 9, 10), 7))
    )
    assert rewritten_partitions == {f"day={march(day)}" for day in days}


def test_late_response_rewrites_only_its_request_partition(folder):
    job = OverdueRequests(folder / "table")
    requests_df = table(
        schemas.REQUEST_SCHEMA,
        [(day, march(day), "s", at(day)) for day in range(1, 22)],
    )
    response_df = table(
        schemas.RESPONSE_SCHEMA, [(3, march(3), "s", at(30), 200, None)]
    )
    replay(job, folder, [requests_df], [response_df.limit(0)])
    assert get_rewritten_partitions(job, folder, requests_df.limit(0), response_df) == {
        f"day={march(3)}"
    }
    assert_rows(job.read().select("state"), [("late",)] + [("unanswered",)] * 20)
