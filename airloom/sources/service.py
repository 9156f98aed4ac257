"""Air-quality API client that transforms a DataFrame of requests by adding their responses.

A fetch adds `answered_at`, `http_status` (null after a network failure), `body`, `error_text` and `attempts` to
each request. Live calls and replays of recorded responses share the same interface, so jobs work with either.
"""

import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom import schemas
from airloom.functions.names import redact_api_key
from airloom.operators.dedup import keep_last

FetchFn = Callable[[DataFrame], DataFrame]

# Linear backoff: the delay before the first retry, and the increment for each later one.
RETRY_BACKOFF_STEP_S = 5


@dataclass(frozen=True)
class Endpoint:
    path: str
    # Maps each query parameter to a request column.
    parameters: dict[str, str]
    timeout_s: int
    attempts: int
    spacing_ms: int


# The API's two endpoints. Request spacing keeps a backfill under the rate limit of 60 calls per minute.
CURRENT_ENDPOINT = Endpoint(
    "/data/2.5/air_pollution",
    {"lat": "lat", "lon": "lon"},
    timeout_s=15,
    attempts=1,
    spacing_ms=0,
)
HISTORY_ENDPOINT = Endpoint(
    "/data/2.5/air_pollution/history",
    {"lat": "lat", "lon": "lon", "start": "start_epoch", "end": "end_epoch"},
    timeout_s=20,
    attempts=3,
    spacing_ms=1100,
)


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises on network failures, not on HTTP error statuses."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveService:
    """Calls the API from `workers` tasks. Every action on a result repeats the calls, so materialize it first."""

    base_url: str
    api_key: str = field(repr=False)
    workers: int = 4
    transport: Callable[[str, float], tuple[int, str]] = http_get
    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if not self.api_key:
            raise ValueError("no API key was given")
        if not self.base_url:
            raise ValueError("no service address was given")

    def current(self, requests: DataFrame) -> DataFrame:
        return self.fetch(requests, CURRENT_ENDPOINT)

    def history(self, requests: DataFrame) -> DataFrame:
        return self.fetch(requests, HISTORY_ENDPOINT)

    def fetch(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        response_schema = StructType.fromDDL(f"{schemas.RESPONSE_FIELDS}, attempts INT")
        arrow_schema = to_arrow_schema(response_schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rate_limiter = self._turns(
                TaskContext.get().partitionId(), endpoint.spacing_ms / 1000
            )
            for batch in batches:
                responses = [
                    self._answer(request, endpoint, rate_limiter)
                    for request in batch.to_pylist()
                ]
                columns = (
                    batch.columns
                    + pa.RecordBatch.from_pylist(responses, arrow_schema).columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, batch.schema.names + arrow_schema.names
                )

        return requests.repartition(self.workers).mapInArrow(
            fetch_partition, StructType([*requests.schema, *response_schema])
        )

    def _turns(self, worker_id: int, spacing_s: float) -> Iterator[None]:
        """Rate-limit a worker by sleeping until its next time slot before each yield.

        Slots are assigned to workers round-robin, which enforces the rate limit without coordination.
        """
        cycle = -1
        while True:
            if spacing_s:
                cycle = max(
                    cycle + 1,
                    math.ceil((self.now() / spacing_s - worker_id) / self.workers),
                )
                self.sleep(
                    max(
                        0.0, (cycle * self.workers + worker_id) * spacing_s - self.now()
                    )
                )
            yield

    def _answer(
        self, request: dict, endpoint: Endpoint, rate_limiter: Iterator[None]
    ) -> dict:
        """Send a request, retrying network failures. HTTP errors are not retried, as that would only waste quota."""
        params = {
            name: request[column]
            for name, column in endpoint.parameters.items()
            if request[column] is not None
        }
        url = f"{self.base_url.rstrip('/')}{endpoint.path}?{urllib.parse.urlencode(params)}"
        encoded_key = urllib.parse.quote_plus(self.api_key)
        status = None
        body = None
        error = None
        attempts = 0
        while status is None and attempts < endpoint.attempts:
            self.sleep(RETRY_BACKOFF_STEP_S * attempts)
            next(rate_limiter)
            attempts += 1
            try:
                status, body = self.transport(
                    f"{url}&appid={encoded_key}", endpoint.timeout_s
                )
                error = f"HTTP {status} for {url}" if status >= 400 else None
            except (OSError, HTTPException) as exc:
                error = f"{type(exc).__name__}: {exc}".replace(encoded_key, "***")
        answered_at = datetime.fromtimestamp(self.now(), UTC)
        return dict(
            answered_at=answered_at,
            http_status=status,
            body=body,
            error_text=error,
            attempts=attempts,
        )


def _response_columns() -> list:
    return [
        "answered_at",
        "http_status",
        "body",
        redact_api_key("error_text").alias("error_text"),
    ]


def join_responses(
    requests: DataFrame, responses: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join requests to responses with a sort-merge join.

    A broadcast join would concentrate all response bodies in the few tasks that hold the requests.
    """
    return requests.join(responses.hint("merge"), join_keys, how)


def get_recorded_responses(responses: DataFrame, attempt: int) -> DataFrame:
    """Return the latest recorded response per run and location for the given attempt."""
    latest_responses = keep_last(
        responses.where(col("attempt") == attempt),
        ["run_at", "lat", "lon"],
        ["call_id"],
    )
    return latest_responses.select("run_at", "lat", "lon", *_response_columns())


def make_current_replay_fetcher(
    responses: DataFrame, run_at: datetime, attempt: int = 1
) -> FetchFn:
    """Return a fetcher that replays one attempt of an hourly run.

    A location with no recorded response is treated as a network failure.
    """
    run_responses = get_recorded_responses(
        responses.where(col("run_at") == run_at), attempt
    ).drop("run_at")
    return lambda requests: join_responses(
        requests, run_responses, ["lat", "lon"], "left"
    ).withColumn("attempts", lit(1))


def make_history_replay_fetcher(responses: DataFrame) -> FetchFn:
    """Return a fetcher that replays the history endpoint, including retries.

    It uses the first attempt that received an HTTP response, or the last attempt if none did. Requests with an
    `earlier_attempts` column skip that many recorded attempts.
    """
    request_keys = list(HISTORY_ENDPOINT.parameters.values())
    attempt = col("attempt")

    def fetch(requests: DataFrame) -> DataFrame:
        join_keys, calls = request_keys, responses
        if "earlier_attempts" in requests.columns:
            join_keys = [*request_keys, "earlier_attempts"]
            calls = calls.withColumn(
                "earlier_attempts",
                explode(sequence(attempt - HISTORY_ENDPOINT.attempts, attempt - 1)),
            )
            calls = calls.withColumn("attempt", attempt - col("earlier_attempts"))
        terminal_calls = calls.where(
            attempt.between(1, HISTORY_ENDPOINT.attempts)
            & (col("http_status").isNotNull() | (attempt == HISTORY_ENDPOINT.attempts))
        )
        final_responses = keep_last(
            terminal_calls, join_keys, [-attempt, "call_id"]
        ).select(*join_keys, *_response_columns(), "attempt")
        joined = join_responses(requests, final_responses, join_keys, "left")
        return joined.withColumn(
            "attempts", coalesce(attempt, lit(HISTORY_ENDPOINT.attempts))
        ).drop("attempt")

    return fetch
