"""Distributed HTTP fetching for a DataFrame of URLs, with timeouts and retries."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from email.message import Message
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.session import materialize, get_parallelism

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = frozenset({408, 425, 429, 500, 502, 503, 504})

_REQUESTS_PER_BATCH = 256
_FETCH_RESULT_SCHEMA = """
    url string, object_key string, fetched_at timestamp_ntz, http_status int, body string, n_attempts int, error string
"""
_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "object_key": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "n_attempts": pa.int32(),
        "error": pa.string(),
    }
)


class HttpResponse(NamedTuple):
    status: int
    body: str | None
    retry_after_seconds: float = 0.0


class Client(Protocol):
    """HTTP client interface. Each Spark task creates one instance and shares it across threads."""

    def get(self, request: dict[str, Any], timeout_seconds: float) -> HttpResponse:
        """Send a GET request for one request row. Raise `OSError` on a connection failure or timeout."""


class HttpClient:
    """HTTP client backed by `requests` that reuses connections. Request rows may include a `headers` map."""

    def __init__(self) -> None:
        self._per_thread = threading.local()

    def new_session(self):
        """Create an HTTP session. Override this to add authentication, proxies or adapters."""
        import requests

        return requests.Session()

    def get(self, request: dict[str, Any], timeout_seconds: float) -> HttpResponse:
        if not hasattr(self._per_thread, "session"):
            self._per_thread.session = self.new_session()
        headers = dict(request.get("headers") or {})
        response = self._per_thread.session.get(
            request["url"], headers=headers, timeout=timeout_seconds
        )
        retry_after = response.headers.get("Retry-After", "")
        body = _decode(response.content, response.headers.get("Content-Type", ""))
        return HttpResponse(
            response.status_code,
            body,
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for network errors and transient HTTP failures.

    The delay is the larger of the exponential backoff and `Retry-After`, capped at `longest_wait_seconds`.
    """

    attempts: int = 3
    timeout_seconds: float = 30.0
    first_wait_seconds: float = 1.0
    longest_wait_seconds: float = 60.0


def fetch_urls(
    requests_df: DataFrame,
    client_factory: Callable[[], Client] = HttpClient,
    policy: RetryPolicy = RetryPolicy(),
    n_tasks: int | None = None,
    connections_per_task: int = 8,
) -> DataFrame:
    """Fetch each row's `url` and return a response log that includes the row's `object_key`.

    Failed requests are recorded in `http_status` or `error` and do not fail the job. The log is materialized, so
    reusing it does not repeat the requests. Concurrency is limited to `n_tasks * connections_per_task` requests.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_one = partial(_fetch_with_retries, client_factory(), policy)
        with ThreadPoolExecutor(connections_per_task) as pool:
            for rows in batched(
                (row for batch in batches for row in batch.to_pylist()),
                _REQUESTS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_one, rows)), _FETCH_RESULT_ARROW_SCHEMA
                )

    n_tasks = n_tasks or get_parallelism(requests_df.sparkSession)
    results_df = requests_df.repartition(n_tasks, "url", "object_key").mapInArrow(
        fetch_partition, _FETCH_RESULT_SCHEMA
    )
    # Response IDs are offsets from the run's start time in nanoseconds. A run makes far fewer than one request per
    # nanosecond, so the next run's IDs are always higher.
    id_offset = (
        F.monotonically_increasing_id() % (1 << 33)
    ) * n_tasks + F.spark_partition_id()
    return materialize(
        results_df.select((time.time_ns() + id_offset).alias("response_id"), "*")
    )


def _fetch_with_retries(
    client: Client, policy: RetryPolicy, request: dict[str, Any]
) -> dict[str, Any]:
    for attempt in range(1, policy.attempts + 1):
        result = {
            "url": request["url"],
            "object_key": request["object_key"],
            "n_attempts": attempt,
        }
        result["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
        wait_seconds = policy.first_wait_seconds * 2 ** (attempt - 1)
        try:
            response = client.get(request, policy.timeout_seconds)
        except ValueError as exc:
            return {**result, "error": repr(exc)}
        except OSError as exc:
            result["error"] = repr(exc)
        else:
            result.update(http_status=response.status, body=response.body)
            if response.status not in RETRYABLE_STATUS_CODES:
                return result
            wait_seconds = max(wait_seconds, response.retry_after_seconds)
        if attempt < policy.attempts:
            time.sleep(min(wait_seconds, policy.longest_wait_seconds))
    return result


def _decode(content: bytes, content_type: str) -> str:
    """Decode using the declared charset, falling back to UTF-8 and then to Windows-1252, the browser default."""
    header = Message()
    header["Content-Type"] = content_type
    for charset in filter(None, (header.get_content_charset(), "utf-8")):
        try:
            return content.decode(charset).removeprefix("\ufeff")
        except (LookupError, UnicodeError):
            continue
    return content.decode("cp1252", "replace")
