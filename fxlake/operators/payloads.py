"""Parse provider responses into one row per currency.

A *response* is the raw result of a request. It is an accepted *payload* if it succeeded and has a
``rates`` key. A parsed payload is a *snapshot*, which is usable if ``rates`` is a non-empty object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxlake import schemas
from fxlake.functions import json_text
from fxlake.functions.arrays import let
from fxlake.operators.grouping import keep_last

ARRIVAL_ORDER = ("fetched_at", "request_id")


def is_successful_response() -> Column:
    """True for a response whose HTTP status is not an error; never null."""
    return F.col("status").isNotNull() & (F.col("status") < 400)


def has_rates() -> Column:
    """True for a body with a top-level ``rates`` key. The key's value is not inspected."""
    return json_text.has_top_level_key(F.col("body"), "rates")


def classify_fetch_outcome() -> Column:
    """Classify a response as ``request_failed``, ``bad_json``, ``no_rates`` or ``saved``."""
    return (
        F.when(~is_successful_response(), "request_failed")
        .when(has_rates(), "saved")
        .when(json_text.is_json(F.col("body")), "no_rates")
        .otherwise("bad_json")
    )


def filter_accepted_payloads(responses: DataFrame) -> DataFrame:
    """Keep successful responses that have a ``rates`` key."""
    return responses.filter(is_successful_response() & has_rates()).drop("status")


def get_latest_per_feed(payloads: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each run date and source."""
    return keep_last(payloads, schemas.FEED_RUN_KEY, ARRIVAL_ORDER)


def get_latest_accepted_payloads(responses: DataFrame) -> DataFrame:
    """Return the latest accepted payload for each run date and source."""
    return get_latest_per_feed(filter_accepted_payloads(responses))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with the snapshot's ``date``, ``base`` and map of ``rates``, all as strings.

    Currencies are map keys rather than columns, so the query plan does not grow with their number.
    Duplicate keys take the last value, and arrays and objects are kept as JSON strings.
    """
    body = F.col("body")
    flat = F.when(json_text.is_flat(body, "rates"), _parse_flat_snapshot(body))
    # The generator blocks predicate pushdown, so each body is parsed once rather than per use.
    return payloads.select(
        "*", F.inline(F.array(flat.otherwise(_parse_nested_snapshot(body))))
    ).drop("body")


def _parse_flat_snapshot(body: Column) -> Column:
    parsed = json_text.parse_as_text(body, schemas.SNAPSHOT_SCHEMA)
    return let(
        parsed, lambda s: s.withField("rates", json_text.last_value_per_key(s.rates))
    )


def _parse_nested_snapshot(body: Column) -> Column:
    """Parse one level at a time, which is slower but exact for nested values and duplicate keys."""

    def build_snapshot(fields: Column) -> Column:
        entries = json_text.parse_tagged_fields(fields["rates"])
        rates = F.transform_values(
            entries, lambda _, value: json_text.untag_value(value)
        )
        metadata_cols = (
            json_text.untag_value(fields[name]).alias(name) for name in ("date", "base")
        )
        return F.struct(*metadata_cols, rates.alias("rates"))

    tagged = json_text.quote_numbers(json_text.tag_strings(body))
    return let(json_text.parse_tagged_fields(tagged), build_snapshot)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a snapshot. Rejected responses yield all-null snapshots."""
    accepted_body = F.when(is_successful_response() & has_rates(), F.col("body"))
    return parse_payloads(responses.withColumn("body", accepted_body).drop("status"))


def is_usable_snapshot() -> Column:
    """True for a snapshot that quotes at least one currency; never null."""
    return F.col("rates").isNotNull() & (F.size("rates") > 0)


def filter_usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots whose ``rates`` is missing, empty or not an object."""
    return snapshots.filter(is_usable_snapshot())


def rates_to_map(snapshots: DataFrame) -> DataFrame:
    """Convert a ``rates`` struct with one field per currency to a map. Maps are left unchanged."""
    rates_type = snapshots.schema["rates"].dataType
    if not isinstance(rates_type, StructType):
        return snapshots
    rates = F.col("rates")
    values = F.array(*(rates[name].cast("string") for name in rates_type.names))
    rates_map = F.map_from_arrays(F.lit(rates_type.names), values).cast(
        "map<string, string>"
    )
    return snapshots.withColumn("rates", F.when(rates.isNotNull(), rates_map))


def explode_rates(snapshots: DataFrame) -> DataFrame:
    """Explode ``rates`` into one ``(currency, rate)`` row per entry, including null rates."""
    entries = F.explode("rates").alias("currency", "rate")
    return rates_to_map(snapshots).select("*", entries).drop("rates")
