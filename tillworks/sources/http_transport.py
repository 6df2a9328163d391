"""HTTP client that calls the live feed service from the executors."""

import base64
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.feeds import ALL_FEEDS_ENDPOINT, Feed
from tillworks.operators.frames import literal_frame
from tillworks.sources.feed_service import FeedServiceError
from tillworks.sources.json_files import days_in_range
from tillworks.sources.scratch import materialize

_RESPONSE_SCHEMA = "run_no int, http_status int, body string"

# Spark reads thousands of rows per batch, so a day's JSON array is stored in chunks of this size.
CHUNK_BYTES = 16 * 1024
_CHUNKS_PER_BATCH = 64


def basic_authorization(user: str, password: str) -> str:
    """Build the ``Authorization`` header value for HTTP Basic authentication."""
    return "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode("ascii")


@dataclass(frozen=True)
class HttpTransport:
    """Fetches feed data by POSTing date ranges to the service.

    The service is non-deterministic, so responses are materialized before they are read.

    Attributes:
        timeout: request timeout in seconds.
        limit: maximum number of logins per request, or None for the service's default.
        attempts: maximum number of attempts for a request that times out or gets a server error.
        retry_wait: delay between attempts in seconds.
        connections: maximum number of concurrent requests.
        opener: factory for each task's ``urllib`` opener, for proxies, certificates or tests.
    """

    spark: SparkSession
    base_url: str
    timeout: float = 30
    limit: int | None = None
    attempts: int = 3
    retry_wait: float = 5
    connections: int = 8
    opener: Callable[[], urllib.request.OpenerDirector] = urllib.request.build_opener

    def responses(
        self, feeds: Sequence[Feed], start: date, end: date, authorization: str | None
    ) -> DataFrame:
        """Send one request per feed and day, and return the responses.

        Large arrays are never fully buffered. They are streamed and split at record boundaries,
        so one attempt can produce several response rows.
        """
        days = days_in_range(start, end)
        rows = [(feed.name, feed.endpoint, day) for feed in feeds for day in days]
        requests_df = literal_frame(
            self.spark, rows, "feed string, endpoint string, ds date"
        )
        payload = _payload(start_date=col("ds"), end_date=col("ds"), limit=self.limit)
        return self._send(requests_df, payload, authorization, in_pieces=True)

    def envelopes(self, requests_df: DataFrame, authorization: str | None) -> DataFrame:
        """Fetch all three feeds into a ``body`` for each ``start_date, end_date, row_limit``."""
        payload = _payload(
            start_date=col("start_date"),
            end_date=col("end_date"),
            limit=col("row_limit"),
        )
        with_endpoint_df = requests_df.withColumn("endpoint", lit(ALL_FEEDS_ENDPOINT))
        responses_df = self._send(
            with_endpoint_df, payload, authorization, in_pieces=False
        )
        successful_df = responses_df.where(col("http_status") == 200)
        if (
            n_failed := responses_df.where(col("run_no") == 1).count()
            - successful_df.count()
        ):
            raise FeedServiceError(f"{n_failed} requests for all feeds failed")
        return successful_df.drop("run_no", "http_status")

    def _send(
        self,
        df: DataFrame,
        payload: Column,
        authorization: str | None,
        *,
        in_pieces: bool,
    ) -> DataFrame:
        """Send the requests in ``df`` and return one row per attempt or chunk.

        Each row has the request's columns followed by ``run_no, http_status, body``.
        """
        schema = StructType(
            [*df.drop("endpoint").schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)
        read_body = (
            _make_array_reader(CHUNK_BYTES) if in_pieces else lambda resp: [resp.read()]
        )
        rows_per_batch = _CHUNKS_PER_BATCH if in_pieces else 1
        make_opener = self.opener
        post_with_retries = self._client(authorization, read_body)

        def fetch_partition(batches):
            opener = make_opener()
            response_rows = (
                request | response
                for batch in batches
                for request in batch.to_pylist()
                for response in post_with_retries(
                    opener, request["endpoint"], request["payload"]
                )
            )
            for rows in batched(response_rows, rows_per_batch):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        partitioned_df = df.withColumn("payload", payload).repartition(self.connections)
        return materialize(partitioned_df.mapInArrow(fetch_partition, schema))

    def _client(self, authorization: str | None, read_body: Callable):
        """Build a function that POSTs a payload with retries and yields the responses.

        It closes over plain values only, so executors need neither the session nor this package.
        """
        base_url = self.base_url.rstrip("/")
        timeout = self.timeout
        max_attempts = self.attempts
        retry_wait = self.retry_wait

        def post(
            opener, endpoint: str, payload: str
        ) -> Iterator[tuple[int | None, str | None]]:
            headers = {"Content-Type": "application/json"}
            request = urllib.request.Request(
                f"{base_url}/{endpoint}", payload.encode(), headers
            )
            if authorization:
                request.add_unredirected_header("Authorization", authorization)
            try:
                with opener.open(request, timeout=timeout) as response:
                    for body in read_body(response):
                        yield response.status, body.decode(errors="replace")
            except urllib.error.HTTPError as error:
                yield error.code, None
            except (OSError, http.client.HTTPException):
                yield None, None

        def post_with_retries(opener, endpoint: str, payload: str):
            for attempt in range(1, max_attempts + 1):
                if attempt > 1:
                    time.sleep(retry_wait)
                for status, body in post(opener, endpoint, payload):
                    yield {"run_no": attempt, "http_status": status, "body": body}
                if status is not None and status < 500:
                    return

        return post_with_retries


def _make_array_reader(chunk_size: int) -> Callable:
    """Build a reader that splits a JSON array response into arrays of about ``chunk_size`` bytes.

    The reader splits only between objects of the top-level array and does no validation: all
    chunks are valid JSON if and only if the whole body is. It is a nested function so that it can
    be serialized to executors that do not have this package.
    """
    depth_deltas = np.zeros(256, np.int8)
    depth_deltas[list(b"[{")], depth_deltas[list(b"]}")] = 1, -1
    is_token = bytes(code in b'[]{},"' for code in range(256))

    def find_last_boundary(data: bytes) -> int | None:
        masked = (
            data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
            if b"\\" in data
            else data
        )
        offsets = np.flatnonzero(np.frombuffer(masked.translate(is_token), bool))
        tokens = np.frombuffer(masked, np.uint8)[offsets]
        is_unquoted = ~np.logical_xor.accumulate(tokens == ord('"'))
        is_top_level = is_unquoted & (
            np.cumsum(depth_deltas[tokens] * is_unquoted) == 1
        )
        is_sep = (
            (tokens[:-2] == ord("}"))
            & (tokens[1:-1] == ord(","))
            & (tokens[2:] == ord("{"))
        )
        boundaries = offsets[1:-1][is_sep & is_top_level[1:-1]]
        return boundaries[-1] if len(boundaries) else None

    def read_chunks(response) -> Iterator[bytes]:
        buffer = b""
        # Grow the read size with the buffer to limit rescans of a record larger than a chunk.
        while data := response.read(max(chunk_size, len(buffer))):
            buffer += data
            if len(buffer) >= chunk_size and (boundary := find_last_boundary(buffer)):
                yield buffer[:boundary] + b"]"
                buffer = b"[" + buffer[boundary + 1 :]
        # read(n) does not raise if the connection closes early, so check for truncation.
        if missing_bytes := getattr(response, "length", None):
            raise http.client.IncompleteRead(buffer, missing_bytes)
        yield buffer

    return read_chunks


def _payload(**fields: Column | int | None) -> Column:
    """Serialize the fields as a JSON object, omitting nulls so the service's defaults apply."""
    return to_json(struct(*(lit(value).alias(name) for name, value in fields.items())))
