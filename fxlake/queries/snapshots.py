"""Queries that fetch, land, parse and unpivot snapshots to produce validated quotes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.analytics import feeds
from fxlake.operators import payloads
from fxlake.plans import ingest, trace, validate
from fxlake.queries import sql
from fxlake.schemas import FEED_RUN_KEY
from fxlake.sources.datasets import read_table
from fxlake.sources.documents import write_documents
from fxlake.sources.lake import Lake
from fxlake.sources.providers import RecordedProvider
from fxlake.workspace import create_scratch_folder


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each request to the recorded provider and return its outcome."""
    provider = RecordedProvider(read_table(spark, data_dir, "feed_responses"))
    staging = Lake(create_scratch_folder(spark, "fetch")).staging
    ingest.fetch(read_table(spark, data_dir, "fetch_requests"), provider, staging)
    return staging.read().select(
        "request_id", *FEED_RUN_KEY, "status", "outcome", "body"
    )


FETCH_OUTCOMES_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT request_id, q.run_date, q.source, status,
       CASE WHEN status IS NULL OR status >= 400 THEN 'request_failed'
            WHEN document IS NULL THEN 'bad_json'
            WHEN NOT accepted THEN 'no_rates' ELSE 'saved' END AS outcome,
       CASE WHEN accepted THEN body END AS body
FROM fetch_requests q LEFT JOIN responses USING (request_id)"""


def payload_has_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose body has a top-level ``rates`` key, regardless of status."""
    return read_table(spark, data_dir, "feed_responses").filter(payloads.has_rates())


BODIES_WITH_RATES_SQL = """
SELECT * FROM feed_responses
WHERE list_contains(json_keys(CASE WHEN json_valid(body) THEN body END), 'rates')"""


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest accepted payload per feed and run date, then read back the raw zone."""
    raw_zone = Lake(create_scratch_folder(spark, "land")).raw
    ingest.land(read_table(spark, data_dir, "feed_responses"), raw_zone)
    return raw_zone.read().drop("fetched_at")


RAW_ZONE_SQL = (
    f"WITH {sql.PAYLOADS_CTE} SELECT run_date, source, request_id, body FROM payloads"
)


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads_df = payloads.get_latest_accepted_payloads(
        read_table(spark, data_dir, "feed_responses")
    )
    return payloads.parse_payloads(payloads_df.drop("fetched_at"))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed payload into a snapshot with a date, base and rates."""
    return _load_snapshots(spark, data_dir)


SNAPSHOTS_SQL = f"""
WITH {sql.PAYLOADS_CTE}, {sql.build_entries_cte("payloads")}
SELECT request_id, run_date, source, date, base,
       CASE WHEN json_type(p.rates) = 'OBJECT' THEN map_from_entries(coalesce(
           (SELECT list((currency, rate)) FROM entries e WHERE e.request_id = p.request_id), []))
       END AS rates
FROM payloads p"""


def usable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed snapshots that quote at least one currency."""
    return payloads.filter_usable_snapshots(_load_snapshots(spark, data_dir))


USABLE_SNAPSHOTS_SQL = f"{SNAPSHOTS_SQL} WHERE usable"


def explode_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed snapshots into one untyped row per rate entry, with response metadata."""
    return payloads.explode_rates(_load_snapshots(spark, data_dir))


SNAPSHOT_ENTRIES_SQL = f"""
WITH {sql.PAYLOADS_CTE}, {sql.build_entries_cte("payloads")}
SELECT request_id, run_date, source, date, base, currency, rate FROM entries"""


def rates_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each wide snapshot's ``rates`` struct to a map keyed by currency."""
    return payloads.rates_to_map(read_table(spark, data_dir, "wide_snapshots"))


WIDE_SNAPSHOTS_AS_MAPS_SQL = """
SELECT run_date, source, date, base,
       (SELECT map_from_entries(list((key, value ->> '$')))
        FROM json_each(to_json(w.rates))) AS rates
FROM wide_snapshots w"""


def unpivot_wide_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide snapshots to one row per snapshot and currency."""
    return payloads.explode_rates(read_table(spark, data_dir, "wide_snapshots"))


WIDE_SNAPSHOT_ENTRIES_SQL = """
SELECT run_date, source, date, base, e.key AS currency, e.value ->> '$' AS rate
FROM wide_snapshots, json_each(to_json(rates)) e"""


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: read JSON snapshot files and write validated CSV per run date."""
    lake = Lake(create_scratch_folder(spark, "validate"))
    ingest.land_as_files(
        read_table(spark, data_dir, "feed_responses"), lake.root / "json"
    )
    validate.validate(ingest.read_payload_files(lake.root / "json"), lake.validated)
    return lake.validated.read()


VALIDATED_QUOTES_SQL = (
    f"WITH {sql.PAYLOADS_CTE}, {sql.VALIDATED_CTE} SELECT * FROM validated"
)


def export_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every entry of the landed payloads as CSV, without cleaning or casting."""
    zone = Lake(create_scratch_folder(spark, "unfiltered")).unfiltered
    payloads_df = payloads.get_latest_accepted_payloads(
        read_table(spark, data_dir, "feed_responses")
    )
    validate.export_unfiltered(payloads_df, zone)
    return zone.read()


UNFILTERED_QUOTES_SQL = f"""
WITH {sql.PAYLOADS_CTE}, {sql.build_entries_cte("payloads")}
SELECT run_date, {sql.trim_to_null("date")} AS date, {sql.trim_to_null("base")} AS base,
       {sql.trim_to_null("currency")} AS currency, {sql.trim_to_null("rate")} AS rate
FROM entries"""


def trace_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and export all payloads, and report whether each entry reaches the warehouse."""
    lake = Lake(create_scratch_folder(spark, "trace"))
    ingest.land(read_table(spark, data_dir, "feed_responses"), lake.raw)
    return trace.trace_entries(lake, date.min, date.max)


ENTRY_OUTCOMES_SQL = f"""
WITH {sql.PAYLOADS_CTE}, {sql.build_entries_cte("payloads")},
dated AS (
    SELECT *, TRY_CAST(date AS TIMESTAMPTZ)::DATE AS quote_day,
           (TRY_CAST(rate AS DOUBLE) > 0) IS TRUE AS kept,
           bool_or(kept AND quote_day IS NULL) OVER (PARTITION BY run_date) AS refused
    FROM entries),
judged AS (
    SELECT *, max(run_date) FILTER (kept AND NOT refused) OVER (PARTITION BY quote_day) AS winner
    FROM dated)
SELECT run_date, source, request_id, currency, rate, quote_day,
       CASE WHEN NOT kept THEN 'dropped' WHEN refused THEN 'refused'
            WHEN winner > run_date THEN 'superseded' ELSE 'loaded' END AS fate,
       CASE WHEN fate = 'superseded' THEN winner END AS superseded_by
FROM judged"""


def revalidate_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's first attempt per run date, apply reruns, and report the final state."""
    responses_df = read_table(spark, data_dir, "feed_responses")
    first_request_id = F.min(F.struct(*payloads.ARRIVAL_ORDER))["request_id"].alias(
        "request_id"
    )
    first_attempts_df = responses_df.groupBy(*FEED_RUN_KEY).agg(first_request_id)
    zone = validate.FeedZone(create_scratch_folder(spark, "reruns"))
    for join_type in ("left_semi", "left_anti"):
        zone.apply(
            payloads.parse_responses(
                responses_df.join(first_attempts_df, "request_id", join_type)
            )
        )
    return feeds.count_attempts(responses_df).join(
        zone.outputs(), list(FEED_RUN_KEY), "left"
    )


RERUN_OUTPUTS_SQL = f"""
WITH {sql.LAST_USABLE_CTE}, {sql.build_entries_cte("last_usable")},
outputs AS (
    SELECT run_date, source, request_id,
           count(*) FILTER (TRY_CAST(rate AS DOUBLE) > 0) AS quotes
    FROM entries GROUP BY ALL),
attempts AS (
    SELECT run_date, source, count(*) AS attempts,
           count(*) FILTER (accepted AND usable) AS usable_attempts
    FROM responses GROUP BY ALL)
SELECT * FROM attempts LEFT JOIN outputs USING (run_date, source)"""


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each non-empty body to a JSON file and classify it as usable, skipped or corrupt."""
    responses_df = read_table(spark, data_dir, "feed_responses").filter(
        F.col("body") != ""
    )
    folder = create_scratch_folder(spark, "snapshot-files")
    file_name = F.format_string("%d.json", "request_id")
    write_documents(
        responses_df.withColumns({"name": file_name, "content": F.col("body")}), folder
    )
    classified_df = feeds.classify_snapshots(ingest.read_payload_files(folder))
    request_id = F.substring_index("name", ".", 1).cast("bigint")
    return classified_df.select(
        request_id.alias("request_id"), *classified_df.drop("name").columns
    )


SNAPSHOT_STATUSES_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT request_id, run_date,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN usable THEN 'usable' ELSE 'skipped' END AS verdict,
       date, base, coalesce(len(list_distinct(json_keys(rates))), 0) AS entries
FROM responses WHERE body <> ''"""
