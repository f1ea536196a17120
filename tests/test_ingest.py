from pathlib import Path

import pytest

from fxlake import schemas
from fxlake.operators.payloads import parse_responses
from fxlake.plans.ingest import fetch, land, build_requests
from fxlake.plans.validate import FeedZone, SnapshotCount, export_unfiltered, validate
from fxlake.sources.providers import HttpProvider
from tests.support import (
    assert_rows,
    at,
    get_file_mtimes,
    march,
    make_snapshot_json,
    table,
)

# Dummy API key for testing.
API_KEY = "made-up/key"


def responses(*rows):
    """Build responses from ``(request id, run day, source, rates)``, timestamped in ID order."""
    return table(
        schemas.RESPONSE_SCHEMA,
        [
            (i, march(d), s, at(d, i), 200, make_snapshot_json(march(d), rates))
            for i, d, s, rates in rows
        ],
    )


def test_fetch_retries_records_failures_and_redacts_api_key(spark, lake, monkeypatch):
    calls = []

    def fake_transport(url, timeout):
        calls.append(url)
        if "/down" in url:
            raise TimeoutError(f"no answer from {url}")
        if "/denied" in url or ("/flaky" in url and calls.count(url) < 3):
            return (401 if "/denied" in url else 503), "sorry"
        return 200, f'{{"rates": {{}}, "asked": "{url}"}}'

    monkeypatch.setitem(spark.sparkContext.environment, "TEST_RATES_KEY", API_KEY)
    endpoints = dict.fromkeys(
        ["down", "denied", "flaky"], "x:/{source}/{run_date}?key={key}"
    )
    provider = HttpProvider(
        endpoints, "TEST_RATES_KEY", backoff_seconds=0, transport=fake_transport
    )
    fetch(
        build_requests(spark, march(12), [*endpoints, "unknown"]),
        provider,
        lake.staging,
    )
    assert_rows(
        lake.staging.read().select("source", "status", "outcome", "body"),
        [
            ("down", None, "request_failed", None),
            ("unknown", None, "request_failed", None),
            ("denied", 401, "request_failed", None),
            (
                "flaky",
                200,
                "saved",
                '{"rates": {}, "asked": "x:/flaky/2024-03-12?key=***"}',
            ),
        ],
    )
    staged_text = str(lake.staging.read().collect())
    assert "TimeoutError" in staged_text and "made-up" not in staged_text


def test_rerun_overwrites_only_successfully_refetched_payloads(lake):
    initial_df = responses(
        (1, 12, "a", {}), (2, 12, "b", {}), (5, 12, "c", {}), (3, 13, "a", {})
    )
    land(initial_df, lake.raw)
    other_partition_mtimes = get_file_mtimes(
        f"{lake.raw.folder.path}/run_date={march(13)}"
    )
    failed_df = table(
        schemas.RESPONSE_SCHEMA,
        [(9, march(12), "b", at(13), 503, make_snapshot_json(march(12), {}))],
    )
    for _ in range(2):
        land(responses((8, 12, "a", None), (4, 12, "c", {})).union(failed_df), lake.raw)
        assert_rows(lake.raw.read().select("request_id"), [(8,), (2,), (5,), (3,)])
    assert (
        get_file_mtimes(f"{lake.raw.folder.path}/run_date={march(13)}")
        == other_partition_mtimes
    )


def test_land_raises_on_write_failure(lake):
    Path(lake.root.path).write_text("a file where the root should be")
    with pytest.raises(Exception, match="(?i)directory|cannot create"):
        land(responses((1, 12, "a", {})), lake.raw)


def test_revalidation_clears_partition_for_invalid_quotes_but_not_unusable_snapshot(
    lake,
):
    validate(
        responses(*[(day, day, "a", {"EUR": "2"}) for day in (11, 12, 13)]),
        lake.validated,
    )
    counts = validate(
        responses((1, 12, "a", {"EUR": "na"}), (2, 13, "a", [])), lake.validated
    )
    assert counts == [SnapshotCount(march(12), 1, 0), SnapshotCount(march(13), 0, 1)]
    assert_rows(lake.validated.read().select("run_date"), [(march(11),), (march(13),)])


def test_export_overwrites_processed_run_dates(lake):
    initial_df = responses(*[(day, day, "a", {"EUR": " na "}) for day in (11, 12, 13)])
    export_unfiltered(initial_df, lake.unfiltered)
    export_unfiltered(
        responses((1, 12, "a", {"JPY": None}), (2, 13, "a", {})), lake.unfiltered
    )
    exported_df = lake.unfiltered.read().select("run_date", "currency", "rate")
    assert_rows(exported_df, [(march(11), "EUR", "na"), (march(12), "JPY", None)])


def test_cleared_feed_ignores_out_of_order_response(folder):
    zone = FeedZone(folder)
    zone.apply(
        parse_responses(
            responses((1, 12, "a", {"EUR": "1"}), (2, 12, "b", {"EUR": "2"}))
        )
    )
    zone.apply(
        parse_responses(responses((5, 12, "a", {"EUR": "na"}), (6, 12, "b", {})))
    )
    zone.apply(
        parse_responses(
            responses((3, 12, "a", {"EUR": "3"}), (2, 12, "b", {"EUR": "2"}))
        )
    )
    assert_rows(zone.outputs().drop("run_date"), [("a", 5, 0), ("b", 2, 1)])
    assert_rows(zone.quotes().select("source", "rate"), [("b", 2.0)])
