"""Health reports for the daily feeds: content, freshness and reliability.

Reports on accepted payloads use the latest payload per run date and feed. They extract the
required fields before deduplicating, so payload bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions import json_text
from fxlake.functions.dates import seconds_between
from fxlake.functions.text import to_instant
from fxlake.operators import payloads
from fxlake.operators.grouping import null_safe_join, compute_order_statistics
from fxlake.schemas import FEED_RUN_KEY
from fxlake.workspace import materialize

_FRIDAY = 4
_PAYLOAD_KEY = (*FEED_RUN_KEY, *payloads.ARRIVAL_ORDER)


def classify_snapshots(documents: DataFrame) -> DataFrame:
    """Classify each ``body`` as ``usable``, ``skipped`` or ``corrupt``, and count its entries."""
    body = F.col("body")
    is_usable = payloads.is_usable_snapshot()
    validated = documents.withColumn(
        "body", F.when(json_text.is_json_object(body), body)
    )
    snapshots = payloads.parse_payloads(validated.withColumn("corrupt", body.isNull()))
    verdict = (
        F.when(F.col("corrupt"), "corrupt")
        .when(is_usable, "usable")
        .otherwise("skipped")
    )
    return snapshots.select(
        *documents.drop("body").columns,
        verdict.alias("verdict"),
        "date",
        "base",
        F.when(is_usable, F.size("rates")).otherwise(0).cast("bigint").alias("entries"),
    )


def profile_snapshot_fields(responses: DataFrame) -> DataFrame:
    """Profile each feed's top-level and ``rates`` fields: JSON type, count, first and last run."""
    documents = responses.filter(
        payloads.is_successful_response() & json_text.is_json_object(F.col("body"))
    )
    top_level_fields = json_text.parse_tagged_fields(
        json_text.tag_strings(F.col("body"))
    )
    fields_by_level = F.create_map(
        F.lit("top"),
        F.col("top"),
        F.lit("rates"),
        json_text.parse_tagged_fields(F.col("top")["rates"]),
    )
    fields = (
        documents.select(*FEED_RUN_KEY, top_level_fields.alias("top"))
        .select(*FEED_RUN_KEY, F.explode(fields_by_level).alias("level", "fields"))
        .select(*FEED_RUN_KEY, "level", F.explode("fields").alias("field", "value"))
        .withColumn("json_type", json_text.tagged_type(F.col("value")))
    )
    return fields.groupBy("source", "level", "field", "json_type").agg(
        F.count("*").alias("responses"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
    )


def count_attempts(responses: DataFrame) -> DataFrame:
    """Count total attempts and those that returned a usable snapshot, per run date and feed."""
    by_feed_run = payloads.parse_responses(responses).groupBy(*FEED_RUN_KEY)
    return by_feed_run.agg(
        F.count("*").alias("attempts"),
        F.count_if(payloads.is_usable_snapshot()).alias("usable_attempts"),
    )


def _summarize_usable_snapshots(
    accepted: DataFrame, output_col: str, summary: Column
) -> DataFrame:
    """Summarize the latest payload per run date and feed, if it is a usable snapshot."""
    usable_summary = F.when(payloads.is_usable_snapshot(), summary).alias(output_col)
    summaries = payloads.parse_payloads(accepted).select(*_PAYLOAD_KEY, usable_summary)
    return (
        payloads.get_latest_per_feed(summaries)
        .select(*FEED_RUN_KEY, output_col)
        .dropna(subset=output_col)
    )


def detect_currency_set_changes(accepted: DataFrame) -> DataFrame:
    """Return the currencies ``added`` or ``removed`` since each feed's previous usable snapshot."""
    feed_window = Window.partitionBy("source").orderBy("run_date")
    with_previous = _summarize_usable_snapshots(
        accepted, "now", F.map_keys("rates")
    ).select(
        "*",
        F.lag("run_date").over(feed_window).alias("previous_run_date"),
        F.lag("now").over(feed_window).alias("before"),
    )
    changes = F.create_map(
        F.lit("added"),
        F.array_except("now", "before"),
        F.lit("removed"),
        F.array_except("before", "now"),
    )
    return with_previous.select(
        "*", F.explode(changes).alias("change", "codes")
    ).select(
        "source",
        "run_date",
        "previous_run_date",
        F.explode("codes").alias("currency"),
        "change",
    )


def compute_snapshot_freshness(accepted: DataFrame) -> DataFrame:
    """Compute and classify the lag between each payload's quote date and run date.

    Friday quotes are not considered stale over the following weekend.
    """
    quote_day = F.col("quote_day")
    lag_days = F.col("lag_days")
    verdict = (
        F.when(quote_day.isNull(), "undated")
        .when(lag_days < 0, "ahead")
        .when(lag_days == 0, "fresh")
        .when((F.weekday(quote_day) == _FRIDAY) & (lag_days <= 2), "weekend")
        .otherwise("stale")
    )
    payload_date = F.from_json("body", "date string")["date"]
    return (
        payloads.get_latest_per_feed(
            accepted.select(*_PAYLOAD_KEY, payload_date.alias("date"))
        )
        .select(*FEED_RUN_KEY, F.to_date(to_instant(F.col("date"))).alias("quote_day"))
        .withColumn("lag_days", F.datediff("run_date", quote_day))
        .withColumn("verdict", verdict)
    )


def find_missing_runs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each feed's date ranges with no accepted payload, and count the requests in each.

    Every requested feed is expected daily, from the first to the last run date across all requests.
    """
    request_counts = requests.groupBy(*FEED_RUN_KEY).agg(F.count("*").alias("requests"))
    calendar = requests.agg(F.sequence(F.min("run_date"), F.max("run_date"))).scalar()
    feed_calendars = (
        requests.select("source").distinct().withColumn("calendar", calendar)
    )
    accepted_runs = (
        payloads.filter_accepted_payloads(responses).select(*FEED_RUN_KEY).distinct()
    )
    missing_runs = (
        feed_calendars.select(F.explode("calendar").alias("run_date"), "source")
        .join(accepted_runs, list(FEED_RUN_KEY), "left_anti")
        .join(request_counts, list(FEED_RUN_KEY), "left")
    )
    row_number = F.row_number().over(Window.partitionBy("source").orderBy("run_date"))
    return (
        missing_runs.withColumn("stretch", F.unix_date("run_date") - row_number)
        .groupBy("source", "stretch")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        )
        .drop("stretch")
    )


def compute_feed_reliability(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute request counts by outcome and the exact median and p95 latency for each feed."""
    response_outcomes = responses.select(
        "request_id",
        "fetched_at",
        F.when(~payloads.is_successful_response(), "http_errors")
        .when(payloads.has_rates(), "accepted")
        .otherwise("bad_bodies")
        .alias("ending"),
    )
    request_outcomes = materialize(
        requests.join(response_outcomes, "request_id", "left").select(
            "source",
            F.coalesce("ending", F.lit("timed_out")).alias("ending"),
            seconds_between(F.col("requested_at"), F.col("fetched_at")).alias("wait"),
        )
    )
    outcomes = ("timed_out", "http_errors", "accepted", "bad_bodies")
    counts = request_outcomes.groupBy("source").agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(F.col("ending") == outcome).alias(outcome)
            for outcome in outcomes
        ),
    )

    def nearest_rank(count: Column, percentile: int) -> Column:
        return F.ceil(count * percentile / 100)

    latency_ranks = {
        "median_wait": lambda n: nearest_rank(n, 50),
        "p95_wait": lambda n: nearest_rank(n, 95),
    }
    percentiles = compute_order_statistics(
        request_outcomes, ["source"], "wait", latency_ranks
    ).drop("count")
    return counts.join(percentiles, "source", "left")


def find_duplicate_feeds(accepted: DataFrame) -> DataFrame:
    """Find feeds that duplicate another feed's snapshots and so are not independent sources.

    Snapshots match if their date, base and entries are equal, regardless of JSON layout. To avoid
    pairwise comparison, each feed is matched only to the first feed by name with the same snapshot.
    """
    canonical_json = F.to_json(
        F.struct("date", "base", F.sort_array(F.map_entries("rates")))
    )
    digests = materialize(
        _summarize_usable_snapshots(accepted, "digest", F.sha2(canonical_json, 256))
    )
    canonical_feeds = digests.groupBy("run_date", "digest").agg(
        F.min("source").alias("same_as")
    )
    duplicates = null_safe_join(
        digests, canonical_feeds, ["run_date", "digest"]
    ).filter("same_as <> source")
    shared_runs = duplicates.groupBy("source", "same_as").agg(
        F.count("*").alias("shared_runs")
    )
    return shared_runs.join(
        digests.groupBy("source").agg(F.count("*").alias("usable_runs")), "source"
    )
