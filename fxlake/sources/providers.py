"""Rate providers, which map a DataFrame of requests to a DataFrame of responses."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxlake import schemas
from fxlake.session import estimate_task_count

_REQUEST_COLUMNS = ("request_id", "run_date", "source")


class Provider(Protocol):
    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one response row per request, with ``error`` set if no response was received."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays recorded responses. A request with no recorded response is treated as timed out."""

    responses: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        recorded_df = self.responses.select(
            "request_id", "fetched_at", "status", "body"
        )
        # Semi-join to filter the history down to these requests before shuffling any bodies.
        recorded_df = recorded_df.join(requests_df, "request_id", "left_semi")
        responses_df = requests_df.select(*_REQUEST_COLUMNS).join(
            recorded_df, "request_id", "left"
        )
        return responses_df.withColumn(
            "error", F.when(F.col("status").isNull(), "timed out")
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and decoded body."""
    try:
        with urlopen(url, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status or HTTPStatus.OK, response.read().decode(
                charset, "replace"
            )
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpProvider:
    """Calls each source's REST endpoint from the executors.

    ``endpoints`` maps a source, or ``"*"`` as a fallback, to a URL template that may contain
    ``{source}``, ``{run_date}`` and ``{key}``. The API key is read on the executor from the
    environment variable named by ``key_variable``, so it never appears in a query plan, and it
    is redacted from response bodies and error messages.
    At most ``tasks * calls_per_task`` requests run concurrently.
    """

    endpoints: Mapping[str, str]
    key_variable: str | None = None
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    tasks: int | None = None
    calls_per_task: int = 4
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def answer(self, requests_df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(f"{schemas.RESPONSE_SCHEMA}, error string")
        arrow_schema = to_arrow_schema(schema)

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            api_key = os.environ[self.key_variable] if self.key_variable else ""
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for batch in batches:
                    responses = pool.map(
                        lambda request: self._ask(request, api_key), batch.to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

        num_tasks = self.tasks or estimate_task_count(requests_df.sparkSession)
        repartitioned_df = requests_df.select(*_REQUEST_COLUMNS).repartition(
            num_tasks, "request_id"
        )
        return repartitioned_df.mapInArrow(fetch_responses, schema)

    def _ask(self, request: dict, api_key: str) -> dict:
        template = self.endpoints.get(request["source"], self.endpoints.get("*"))
        if template is None:
            return {**request, "error": "no endpoint for this source"}
        url = template.format(
            source=quote(request["source"], safe=""),
            run_date=request["run_date"],
            key=quote(api_key, safe=""),
        )
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException, LookupError, ValueError) as error:
                result = {
                    "error": _redact_key(f"{type(error).__name__}: {error}", api_key)
                }
                continue
            now = datetime.now(timezone.utc)
            result = {
                "fetched_at": now,
                "status": int(status),
                "body": _redact_key(body, api_key),
            }
            if (
                status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                break
        return {**request, **result}


def _redact_key(text: str, api_key: str) -> str:
    return (
        text.replace(api_key, "***").replace(quote(api_key, safe=""), "***")
        if api_key
        else text
    )
