"""Rate-limited HTTP requests that run on the executors."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from reelmill.functions.times import utc_now
from reelmill.operators.joins import repartition_for_parallelism
from reelmill.sources.scratch import materialize

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str], HttpResponse]
# Executes a DataFrame of requests, with the same arguments and result as ``execute_rate_limited_requests``.
RequestExecutor = Callable[
    [DataFrame, str, str, Callable[[dict[str, Any]], HttpResponse], float], DataFrame
]

TIMEOUT_SECONDS = 30
# After "Too Many Requests" or "Service Unavailable", the delay is multiplied by the backoff factor.
OVERLOAD_STATUSES = (429, 503)
OVERLOAD_BACKOFF_FACTOR = 10
MAX_BUFFERED_RESPONSES = 256
MAX_CONCURRENT_GROUPS = 32
RESPONSE_SCHEMA = "called_at timestamp_ntz, http_status int, text string"
RESPONSE_ARROW_TYPES = {
    "called_at": pa.timestamp("us"),
    "http_status": pa.int32(),
    "text": pa.string(),
}


def _decode(content: bytes, charset: str | None) -> str:
    try:
        return content.decode(charset or "utf-8", "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


def http_get(url: str) -> HttpResponse:
    """Fetch a URL and return its status and body, or ``(None, None)`` for an invalid HTTP(S) URL or a network error."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return None, None
        try:
            response = urlopen(
                Request(url, headers={"User-Agent": "reelmill"}),
                timeout=TIMEOUT_SECONDS,
            )
        except HTTPError as error:
            response = error
        with response:
            return response.status, _decode(
                response.read(), response.headers.get_content_charset()
            )
    except (OSError, HTTPException, ValueError):
        return None, None


def _execute_request_batches(
    batches: Iterator[pa.RecordBatch],
    lane: str,
    call: Callable[[dict[str, Any]], HttpResponse],
    pause: float,
) -> Iterator[pa.RecordBatch]:
    next_allowed_at: dict[Any, float] = {}

    def execute_group(requests: list[dict[str, Any]]) -> None:
        for request in requests:
            time.sleep(
                max(0.0, next_allowed_at.get(request[lane], 0.0) - time.monotonic())
            )
            request.update(zip(RESPONSE_ARROW_TYPES, (utc_now(), *call(request))))
            delay = (
                pause * OVERLOAD_BACKOFF_FACTOR
                if request["http_status"] in OVERLOAD_STATUSES
                else pause
            )
            next_allowed_at[request[lane]] = time.monotonic() + delay

    with ThreadPoolExecutor(MAX_CONCURRENT_GROUPS) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, MAX_BUFFERED_RESPONSES):
                chunk, request_groups = batch.slice(
                    offset, MAX_BUFFERED_RESPONSES
                ), defaultdict(list)
                for row in (rows := chunk.to_pylist()):
                    request_groups[row[lane]].append(row)
                list(pool.map(execute_group, request_groups.values()))
                for name, data_type in RESPONSE_ARROW_TYPES.items():
                    chunk = chunk.append_column(
                        name, pa.array([row[name] for row in rows], data_type)
                    )
                yield chunk


def execute_rate_limited_requests(
    requests: DataFrame,
    lane: str,
    order: str,
    call: Callable[[dict[str, Any]], HttpResponse],
    pause: float,
) -> DataFrame:
    """Eagerly execute one request per row and add ``called_at``, ``http_status`` and ``text``.

    ``lane`` is the rate limit key (e.g. account or host). Requests with the same key run in one task, at least
    ``pause`` seconds apart. A task processes its keys concurrently, so delays and timeouts overlap. Responses are
    materialized before they are returned, so requests are repeated only if a task fails mid-run.
    """
    ordered_requests = (
        repartition_for_parallelism(requests, lane)
        .withColumn("_turn", row_number().over(Window.partitionBy(lane).orderBy(order)))
        .sortWithinPartitions("_turn", lane)
    )
    schema = StructType(
        [*ordered_requests.schema, *StructType.fromDDL(RESPONSE_SCHEMA)]
    )
    responses = ordered_requests.mapInArrow(
        lambda batches: _execute_request_batches(batches, lane, call, pause), schema
    )
    return materialize(responses.drop("_turn"))


def generate_base_ingestion_id() -> int:
    """Return a base ID for newly ingested rows, greater than the IDs of any run started in an earlier millisecond."""
    return time.time_ns() // 1_000_000 << 21
