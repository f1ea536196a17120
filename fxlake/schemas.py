"""Schemas and keys for each pipeline stage, from provider to warehouse.

A *rate* is the units of ``currency`` that one unit of ``base`` buys, and a *pair* is a base
and a currency in that order. ``run_date`` is the date a job ran; ``date`` is the quote date.
"""

PAIR_KEY = ("base", "currency")
DAILY_KEY = ("date", *PAIR_KEY)
FEED_RUN_KEY = ("run_date", "source")

# The currency that most others are quoted against, and the default anchor for cross rates.
RESERVE_CURRENCY = "ZNQ"

REQUEST_SCHEMA = (
    "request_id bigint, run_date date, source string, requested_at timestamp"
)
RESPONSE_SCHEMA = "request_id bigint, run_date date, source string, fetched_at timestamp, status int, body string"
FETCH_LOG_SCHEMA = f"{RESPONSE_SCHEMA}, outcome string, error string"
PAYLOAD_SCHEMA = (
    "run_date date, source string, request_id bigint, fetched_at timestamp, body string"
)
SNAPSHOT_SCHEMA = "date string, base string, rates map<string, string>"

TEXT_QUOTE_SCHEMA = "date string, base string, currency string, rate string"
TYPED_QUOTE_SCHEMA = "date timestamp, base string, currency string, rate double"
RAW_QUOTE_SCHEMA = (
    f"run_date date, source string, received_at timestamp, {TEXT_QUOTE_SCHEMA}"
)
BATCH_QUOTE_SCHEMA = f"run_date date, {TYPED_QUOTE_SCHEMA}"
WAREHOUSE_SCHEMA = "date date, base string, currency string, rate float"
RATE_VERSION_SCHEMA = (
    "date date, base string, currency string, version int, rate double, "
    "valid_from date, valid_to date"
)

RATE_FILE_SCHEMA = "file_name string, run_date date, content string"
PAYMENT_SCHEMA = (
    "payment_id bigint, account_id bigint, booked_at timestamp, "
    "base string, currency string, amount decimal(18, 2)"
)
CURRENCY_SCHEMA = "code string, currency_name string, area string"
