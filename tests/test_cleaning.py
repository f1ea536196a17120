from datetime import datetime

import pytest

from fxlake import schemas
from fxlake.operators.cleaning import (
    clean_quotes,
    drop_missing_rates,
    filter_valid_quotes,
)
from fxlake.plans.validate import clean_with_quarantine
from tests.support import INF, NAN, assert_rows, at, march, session_settings, table

VALID_RATE_CASES = {
    "1.25": 1.25,
    " 1.25\t": 1.25,
    "+1e-3": 0.001,
    ".5": 0.5,
    "nan": NAN,
    " INF ": INF,
    "Infinity": INF,
    "1e400": INF,
}
INVALID_RATES = [
    None,
    "",
    "  ",
    "na",
    " na ",
    "NA",
    "N/A",
    "1,25",
    "１２",
    "0",
    "-0.0",
    "-inf",
    "1e-400",
]
DATE_CASES = {
    "2024-03-12": at(12),
    "2024-03-12T08:00:00.250125Z": at(12, 8, seconds=0.250125),
    "2024-03-12 23:30:00-05": at(13, 4, 30),
    "2024-03-12T03:00:00+05:30": at(11, 21, 30),
    "2024-02-30": None,
    "2024-03-12 25:61:00": None,
    "12.03.2024": None,
    "10:15:00": None,
    "now": None,
    "": None,
}


def test_drops_missing_rates_and_casts_columns(spark):
    raw_rates = {"EUR": "1.075", "JPY": "na", "THB": ""}
    quotes_df = table(
        schemas.TEXT_QUOTE_SCHEMA,
        [("2025-06-12", "USD", *entry) for entry in raw_rates.items()],
    )
    assert_rows(clean_quotes(quotes_df), [(datetime(2025, 6, 12), "USD", "EUR", 1.075)])
    assert clean_quotes(quotes_df).columns == quotes_df.columns


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_rate_strings_and_drops_invalid_rates(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_rates = [*VALID_RATE_CASES, *INVALID_RATES]
        quotes_df = table(
            schemas.TEXT_QUOTE_SCHEMA, [(None, "A", text, text) for text in raw_rates]
        )
        assert_rows(
            clean_quotes(quotes_df).select("currency", "rate"), VALID_RATE_CASES.items()
        )


def test_unparseable_date_becomes_null_without_dropping_row(spark):
    quotes_df = table(
        schemas.TEXT_QUOTE_SCHEMA, [(text, "A", text, "1") for text in DATE_CASES]
    )
    assert_rows(clean_quotes(quotes_df).select("currency", "date"), DATE_CASES.items())


def test_missing_value_markers_require_exact_match(spark):
    quotes_df = table(
        "rate string", [(text,) for text in (None, " ", " na", "NA", "\tna", "-")]
    )
    assert_rows(drop_missing_rates(quotes_df), [("NA",), ("\tna",), ("-",)])


def test_deduplicates_on_raw_strings(spark):
    raw_rates = ["1.0", "1.0", "1.00", " 1.0", "1.1"]
    quotes_df = table(
        schemas.TEXT_QUOTE_SCHEMA, [(None, None, "EUR", text) for text in raw_rates]
    )
    assert_rows(
        clean_quotes(quotes_df).select("rate"), [(1.0,), (1.0,), (1.0,), (1.1,)]
    )


def test_cleaning_typed_quotes_is_idempotent(spark):
    rows = [(at(12, 5), "A", "B", 1.5), (None, "A", "B", NAN)]
    assert_rows(clean_quotes(table(schemas.TYPED_QUOTE_SCHEMA, rows)), rows)


def test_valid_quotes_require_currency_codes_timestamp_and_finite_rate(spark):
    valid_row = ("2024-03-12", "", "B", "2")
    invalid_fields = [
        (0, "soon"),
        (1, None),
        (2, None),
        (3, "nan"),
        (3, "inf"),
        (3, "0"),
    ]
    rows = [valid_row] + [
        (*valid_row[:i], value, *valid_row[i + 1 :]) for i, value in invalid_fields
    ]
    assert_rows(
        filter_valid_quotes(table(schemas.TEXT_QUOTE_SCHEMA, rows)),
        [("", "B", at(12), 2.0)],
    )


def test_routes_rows_to_clean_or_quarantine_and_rerun_overwrites_both(folder):
    def make_quotes(*rates):
        return table(
            schemas.RAW_QUOTE_SCHEMA,
            [(march(12), "s", at(12), "", "A", "B", rate) for rate in rates],
        )

    clean, quarantine = clean_with_quarantine(
        make_quotes("1", "1", "na", "na", "x", "x", "0"), folder
    )
    assert_rows(clean.read().select("rate"), [(1.0,)])
    assert_rows(
        quarantine.read().select("rate", "reason"),
        [
            ("1", "duplicate"),
            ("x", "duplicate"),
            ("x", "not_a_number"),
            ("0", "not_positive"),
        ]
        + [("na", "missing")] * 2,
    )
    clean_with_quarantine(make_quotes("2"), folder)
    assert_rows(clean.read().select("rate"), [(2.0,)])
    assert quarantine.read().isEmpty()
