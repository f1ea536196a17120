from unittest.mock import Mock

import pytest

from fxlake import schemas
from fxlake.operators import payloads
from fxlake.plans import runs
from fxlake.sources.providers import RecordedProvider
from tests.support import at, march, make_snapshot_json, table

RESPONSE_BODIES_BY_DAY = {
    11: make_snapshot_json(march(11), {"EUR": "1", "JPY": "2"}),
    12: make_snapshot_json(march(11), {"EUR": "3"}),
    13: make_snapshot_json("pending", {"EUR": "4"}),
    14: make_snapshot_json(march(14), {" EUR": "5", "JPY": "na"}),
}
EXPECTED_FINAL_ROWS = [(march(11), "USD", "EUR", 3.0), (march(14), "USD", "EUR", 5.0)]


@pytest.fixture
def responses(spark):
    return table(
        schemas.RESPONSE_SCHEMA,
        [
            (day, march(day), "a", at(day), 200, RESPONSE_BODIES_BY_DAY[day])
            for day in RESPONSE_BODIES_BY_DAY
        ],
    )


def test_fetched_payloads_are_validated_only_once(lake, responses, monkeypatch):
    monkeypatch.setattr(payloads, "has_rates", Mock(wraps=payloads.has_rates))
    runs.fetch_and_land(march(11), responses, RecordedProvider(responses), lake)
    assert payloads.has_rates.call_count == lake.raw.read().count() == 1
