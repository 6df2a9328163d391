"""Read the feed service as a table source, by feed and date range.

A transport provides the service's raw responses, from the network or from a recording. All
responses with the same feed, ``ds`` and ``run_no`` form one attempt, which is accepted or rejected
as a whole.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from tillworks.feeds import FEEDS, Feed, FeedTables
from tillworks.functions import json_text
from tillworks.sources.scratch import materialize

log = logging.getLogger(__name__)

ATTEMPT_KEY = ["feed", "ds", "run_no"]


class FeedServiceError(RuntimeError):
    """Raised when the service returns no usable response."""


class Transport(Protocol):
    def responses(
        self, feeds: Sequence[Feed], start: date, end: date, authorization: str | None
    ) -> DataFrame:
        """Return ``feed, ds, run_no, http_status, body`` rows that are identical on every read."""


@dataclass(frozen=True)
class RecordedTransport:
    """Transport backed by a table of recorded responses, for replays and backfills."""

    recording: DataFrame

    def responses(
        self, feeds: Sequence[Feed], start: date, end: date, authorization: str | None
    ) -> DataFrame:
        is_requested_feed = col("feed").isin([feed.name for feed in feeds])
        return self.recording.filter(is_requested_feed & col("ds").between(start, end))


class Attempts:
    """Service responses and the validation result of each attempt.

    An attempt succeeds if every response has status 200 and a JSON array of objects as its body.
    """

    def __init__(self, responses: DataFrame):
        self.responses = responses
        status = col("http_status")
        error = col("problem")
        error_expr = (
            when(status.isNull(), "no answer")
            .when(status != 200, concat(lit("HTTP "), status.cast("string")))
            .when(~json_text.is_array_of_objects(col("body")), "broken body")
        )
        self.verdicts = materialize(
            responses.withColumn("problem", error_expr)
            .groupBy(*ATTEMPT_KEY)
            .agg(
                count("*").alias("n_responses"),
                count(error).alias("n_failed"),
                concat_ws(",", sort_array(collect_set(error))).alias("problems"),
            )
        )

    def chosen(self, *, latest: bool) -> DataFrame:
        """Return the first or latest successful attempt for each feed and day."""
        run_no = F.max("run_no") if latest else F.min("run_no")
        return (
            self.verdicts.filter("n_failed = 0")
            .groupBy("feed", "ds")
            .agg(run_no.alias("run_no"))
        )

    def answers(self, *, latest: bool) -> DataFrame:
        """Return the responses of the attempts selected by `chosen`."""
        # Safe to broadcast: there is only one row per feed and day.
        return self.responses.join(
            broadcast(self.chosen(latest=latest)), ATTEMPT_KEY, "left_semi"
        )

    def health(self) -> DataFrame:
        """Return attempt, response and failure counts and the latest errors per feed and day."""
        has_failed = col("n_failed") > 0
        run_no = col("run_no")
        return self.verdicts.groupBy("feed", "ds").agg(
            count("*").alias("n_attempts"),
            count_if(has_failed).alias("n_failed_attempts"),
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_failed").alias("n_failed_responses"),
            F.min(when(~has_failed, run_no)).alias("first_good_run"),
            max_by("problems", when(has_failed, run_no)).alias("last_problems"),
        )

    def report(self, *, strict: bool = False) -> None:
        """Log each feed and day with failures. If ``strict``, raise if any never succeeded."""
        errors = []
        for row in sorted(self.health().filter("n_failed_attempts > 0").collect()):
            message = (
                f"{row.feed} for {row.ds}: "
                f"{row.n_failed_attempts} of {row.n_attempts} attempts failed ({row.last_problems})"
            )
            log.warning(message)
            if row.first_good_run is None:
                errors.append(message)
        if strict and errors:
            raise FeedServiceError("; ".join(errors))


@dataclass(frozen=True)
class FeedSource:
    """Reader for typed feed records. ``authorization`` is the HTTP Authorization header value."""

    transport: Transport
    authorization: str | None = field(default=None, repr=False)

    def fetch(self, start: date, end: date, feeds: Sequence[Feed] = FEEDS) -> Attempts:
        """Fetch each feed for each day from ``start`` to ``end``, inclusive."""
        return Attempts(self.transport.responses(feeds, start, end, self.authorization))

    def read(
        self, feed: Feed, start: date, end: date, *, strict: bool = True
    ) -> DataFrame:
        """Return the records of each day's first successful attempt, with ``ds`` and ``run_no``.

        A day whose attempts all failed raises an error if ``strict``, and has no rows otherwise.
        """
        return self._records([feed], start, end, strict)[0]

    def read_all(self, start: date, end: date, *, strict: bool = True) -> FeedTables:
        """Read all three feeds, with the same semantics as `read`."""
        return FeedTables(*self._records(FEEDS, start, end, strict))

    def _records(
        self, feeds: Sequence[Feed], start: date, end: date, strict: bool
    ) -> list[DataFrame]:
        attempts = self.fetch(start, end, feeds)
        attempts.report(strict=strict)
        responses = attempts.answers(latest=False)
        return [
            responses.filter(col("feed") == feed.name).select(
                "ds",
                "run_no",
                inline(json_text.parse(col("body"), ArrayType(feed.schema))),
            )
            for feed in feeds
        ]
