"""Check that alerting scans individual quotes only on days whose rate range could contain a jump."""

from fxlake.streaming import quotes as jobs
from fxlake.streaming.runner import replay
from tests.support import assert_rows, at, march
from tests.test_streaming import quotes


def test_low_volatility_days_compare_only_open_and_close(folder, monkeypatch):
    scanned_days = set()
    original_rate_jumps = jobs.rate_jumps

    def spy_rate_jumps(valid, band):
        scanned_days.update(row.day for row in valid.collect())
        return original_rate_jumps(valid, band)

    monkeypatch.setattr(jobs, "rate_jumps", spy_rate_jumps)
    stable_quotes = [
        (at(1, 9), 100),
        (at(1, 17), 99),
        (at(1, 17), 101),
        (at(3, 9), 105),
        (at(3, 9), 108),
    ]
    volatile_quotes = [
        (at(4, 9), 108),
        (at(4, 10), 112),
        (at(4, 11), 116),
        (at(4, 12), 90),
    ]
    subsequent_quotes = [(at(5, 9), 93), (at(6, 9), 96), (at(6, 10), 50)]
    job = jobs.RateAlerts(folder / "table")
    replay(job, folder, [quotes(*stable_quotes, *volatile_quotes, *subsequent_quotes)])
    alerts_df = job.read().select("quoted_at", "rate", "previous_at", "previous_rate")
    intraday_alerts = [(at(4, 12), 90, at(4, 11), 116), (at(6, 10), 50, at(6, 9), 96)]
    assert_rows(alerts_df, [(at(3, 9), 108, at(1, 17), 101), *intraday_alerts])
    assert scanned_days == {march(4), march(6)}
