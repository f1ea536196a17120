"""Generates a small dataset with many edge-case values, duplicates and ties.

All data is synthetic, including the corrupt response bodies and CSV lines. Values are sampled
from short lists, so that keys collide far more often than in real data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxlake.sources.datasets import DECLARED_SCHEMAS
from tests.support import INF, NAN, at, march

NATIONAL_CURRENCIES = ["ZNQ", "BDJ", "HHQ", "PNZ", "VWJ"]
EDGE_CASE_CODES = ["", " ", "bdj", " ZNQ", "A.B", "A,B", 'A"B', "A\\B", "3:X", "ÐWQ"]
# These two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_CODES += ["\U0001f4b1", "\uff21"]
SOURCES = ["alpha", "Alpha", "beta/2", "_hidden", ""]
RUN_DAYS = [13, 14, 15, 16, 17, 19, 20, 21, 22]
AMOUNTS = [
    Decimal(text) for text in ("10.10", "-10.10", "0.00", "9999999999999.99", "-3.33")
]
RESPONSE_DELAYS = [-1, 0, 2.5, 30, 30.000001, 900]
RATE_TEXTS = ["2.5", "2.50", " 2.5", "+2.6", "3", "2.4e0", "25"]
BAD_RATE_TEXTS = [
    None,
    "",
    " na ",
    "NA",
    "3,25",
    "0",
    "-1",
    "1e-400",
    "1e400",
    "nan",
    "-inf",
]
BAD_DATES = [None, "", "pending", "31.03.2024", "2024-02-30", "10:15:00"]
BAD_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"rates": {"BDJ": "1"',
    '{"rates": {"BDJ": "1"}} and more',
    "{'rates': {'BDJ': '1'}}",
    '[{"rates": {"BDJ": "1"}}]',
    "null",
    '{"Rates": {"BDJ": "1"}}',
    '{"data": {"rates": {"BDJ": "1"}}}',
    '{"date": "2024-03-15", "rates": null}',
    '{"rates": {}, "date": "2024-03-15"}',
    '{"rates": [1, 2], "base": "ZNQ"}',
    '{"rates": "{\\"BDJ\\": \\"1\\"}"}',
]
WIDE_SCHEMA = (
    "run_date date, source string, date string, base string, "
    "rates struct<ZNQ: string, `A.B`: string, `new one`: string>"
)


class _DataGenerator(Random):
    """Generates random values and rows, injecting specific defects on certain run dates."""

    def mostly(self, common: list, rare: list, rare_probability: float = 0.2):
        return self.choice(rare if self.random() < rare_probability else common)

    def code(self, nullable: bool = True) -> str | None:
        return self.mostly(NATIONAL_CURRENCIES, EDGE_CASE_CODES + [None] * nullable)

    def rate_text(self) -> str | None:
        return self.mostly(RATE_TEXTS, BAD_RATE_TEXTS)

    def instant(self, day: int):
        minutes = self.choice([0, 30, 59])
        seconds = self.choice([0, 0, 1e-6, 20, 59.999999])
        return at(day, self.choice([0, 1, 23]), minutes, seconds)

    def time_text(self, day: int) -> str:
        timestamp = self.instant(day)
        eastern = timestamp + timedelta(hours=5.5)
        western = timestamp - timedelta(hours=5)
        variants = [
            f"{timestamp}",
            f"{timestamp.isoformat()}Z",
            f"{eastern}+05:30",
            f"{western}-05",
        ]
        return self.mostly(variants, [str(march(day))])

    def body(self, day: int) -> str | None:
        if self.random() < 0.3:
            return self.choice(BAD_BODIES)
        keys = [
            self.mostly(
                NATIONAL_CURRENCIES, [*EDGE_CASE_CODES, "A\nB", "A\r\nB", "\tBDJ"]
            )
            for _ in range(6)
        ]
        all_invalid = self.random() < 0.15 or day == 19
        json_rates = [json.dumps(self.rate_text()) for _ in keys]
        unquoted = ["2.50", "1e-05", "true"]
        values = [
            '"na"' if all_invalid else self.mostly(json_rates, unquoted) for _ in keys
        ]
        rates = ",\n".join(
            f"{json.dumps(key)}: {value}" for key, value in zip(keys, values)
        )
        quoted_at = (
            self.choice(BAD_DATES)
            if day == 14
            else self.time_text(day - self.randint(-1, 2))
        )
        metadata = f'"date": {json.dumps(quoted_at)}, "base": {json.dumps(self.code())}'
        return f'{{{metadata}, "rates": {{{rates}}}}}'

    def csv_line(self, day: int) -> str:
        codes = ['"' + (self.code() or "").replace('"', '""') + '"' for _ in range(2)]
        rate = self.mostly(RATE_TEXTS, ["", "NaN", "inf", "1e39", "1e-50"])
        fields = [self.time_text(day - self.randint(0, 2)), *codes, rate]
        if day == 15 and self.random() < 0.5:
            malformed = [
                fields[:3],
                [*fields, ""],
                ["soon", *fields[1:]],
                [*fields[:3], "tbd"],
            ]
            fields = self.choice(
                [*malformed, [" "], ["date,base,currency,rate"], ["", "", "", ""]]
            )
        return self.mostly([",".join(fields)], [""], 0.1)

    def request(self, request_id: int, day: int) -> tuple:
        return request_id, march(day), self.choice(SOURCES), at(day, 6)

    def response(self, request: tuple) -> tuple:
        request_id, run_date, source, requested_at = request
        fetched_at = requested_at + timedelta(seconds=self.choice(RESPONSE_DELAYS))
        status = self.mostly([200], [399, 400, 503])
        return request_id, run_date, source, fetched_at, status, self.body(run_date.day)

    def wide_snapshot(self, day: int) -> tuple:
        rates = self.mostly(
            [tuple(self.rate_text() for _ in range(3))], [None, (None,) * 3]
        )
        return march(day), self.choice(SOURCES), self.time_text(day), self.code(), rates

    def raw_quote(self, day: int) -> tuple:
        arrival = march(day), self.choice(SOURCES), self.instant(day)
        quoted_at = self.mostly(
            [self.time_text(day - self.randint(0, 1))], BAD_DATES, 0.1
        )
        base = self.mostly(["ZNQ"], [self.code()], 0.5)
        return *arrival, quoted_at, base, self.code(), self.rate_text()

    def batch_quote(self, day: int) -> tuple:
        is_date_missing = day == 16 and self.random() < 0.1
        quoted_at = None if is_date_missing else self.instant(day - self.randint(0, 3))
        rate = self.mostly([1.1, 1.25, 2.0], [NAN, INF, 1e39, 1e-50, 1e-40])
        return march(day), quoted_at, self.code(), self.code(), rate

    def rate_file(self, day: int, n_lines: int) -> tuple:
        lines = [
            "date,base,currency,rate",
            *(self.csv_line(day) for _ in range(n_lines)),
        ]
        return (
            f"_run {day}/{n_lines}.csv",
            march(day),
            self.choice(["\n", "\r\n"]).join(lines),
        )

    def payment(self, payment_id: int) -> tuple:
        booked_at = self.mostly(
            [self.instant(self.choice([-40, -5, 14, 15, 16]))], [None], 0.05
        )
        base = self.mostly(["ZNQ"], [self.code(nullable=False)], 0.5)
        amount = self.mostly(AMOUNTS, [None], 0.05)
        return payment_id, self.randint(1, 3), booked_at, base, self.code(), amount

    def stored_series(self) -> Iterator[tuple]:
        base, currency = self.code(), self.code()
        rate = self.uniform(0.9, 1.1)
        is_pegged = self.random() < 0.2
        for day in map(march, range(-30, 16)):
            rate *= (
                1 if is_pegged else self.mostly([1, 1.01, 0.99], [1.02, 0.97, 1.4], 0.1)
            )
            if day.weekday() < 5 and self.random() < 0.95:
                stored_rate = self.mostly(
                    [rate], [None, NAN, INF, 0.0, -1.0, rate * 10], 0.05
                )
                yield self.mostly([day], [None], 0.01), base, currency, stored_rate

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return self.sample(rows, len(rows)) + self.choices(rows, k=len(rows) // 15)


def _generate_tables(gen: _DataGenerator) -> dict[str, list[tuple]]:
    requests = [gen.request(i, day) for i, day in enumerate(RUN_DAYS * 9)]
    responses = [gen.response(request) for request in requests if gen.random() < 0.9]
    reseller_responses = [
        (1000 + row[0], row[1], "reseller", *row[3:]) for row in responses[::2]
    ]
    stored = [row for _ in range(45) for row in gen.stored_series()]
    mirrored = [row for row in stored if row[0] != march(5) and gen.random() < 0.99]
    return {
        "fetch_requests": requests[3:],
        "feed_responses": responses + reseller_responses,
        "wide_snapshots": gen.with_repeats(
            [gen.wide_snapshot(day) for day in RUN_DAYS * 4]
        ),
        "raw_quotes": gen.with_repeats(
            [gen.raw_quote(day) for day in [13, 14, 15, 19] * 400]
        ),
        "batch_quotes": gen.with_repeats(
            [gen.batch_quote(day) for day in RUN_DAYS * 70]
        ),
        "rate_files": [
            gen.rate_file(day, n_lines) for day in RUN_DAYS for n_lines in (0, 15, 30)
        ],
        "stored_rates": gen.with_repeats(stored[:300]) + stored[300:],
        "mirror_rates": [
            *mirrored,
            (march(2), "ZNQ", "BDJ", 1.0),
            (*stored[7][:3], 77.0),
        ],
        "payments": gen.with_repeats([gen.payment(i) for i in range(400)]),
        "currencies": [
            (code, f"{code} crown", None) for code in [*NATIONAL_CURRENCIES, "FDQ"]
        ],
    }


def write_data_set(folder: Path, seed: int = 7, empty: bool = False) -> str:
    """Write all ten tables into the folder, or just their schemas if ``empty``."""
    for name, rows in _generate_tables(_DataGenerator(seed)).items():
        schema = to_arrow_schema(
            StructType.fromDDL(DECLARED_SCHEMAS.get(name, WIDE_SCHEMA))
        )
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
