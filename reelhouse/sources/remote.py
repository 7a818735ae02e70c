"""Clients for the remote feed and credits services. Requests are sent from the executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.schemas import RESPONSE_SCHEMA, OCCURRENCE_KEY, PAGE_KEY
from reelhouse.tasks.fetching import (
    FetchResponse,
    Fetcher,
    FetchSettings,
    ReplayFetcher,
    fetch_batches,
)

WORKERS = 4
PAGE_PAUSE_SECONDS = 0.5

_PAGES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Service:
    """A remote service client, consisting of a fetcher and its settings."""

    fetcher: Fetcher
    settings: FetchSettings

    @classmethod
    def feed(cls, fetcher: Fetcher, **settings: Any) -> Service:
        """Create a paginated feed client. By default, each worker pauses after every page."""
        defaults = {"workers": WORKERS, "pause_seconds": PAGE_PAUSE_SECONDS}
        return cls(fetcher, FetchSettings(**defaults | settings))

    @classmethod
    def credits(cls, fetcher: Fetcher, **settings: Any) -> Service:
        """Create a credits client. Defaults to ``WORKERS`` workers with no throttling."""
        return cls(fetcher, FetchSettings(**{"workers": WORKERS} | settings))

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Send each request and append the response columns.

        Every evaluation resends the requests, so write the result to storage before using it.
        """
        request_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in requests_df.dtypes
        )
        fetch_fn = partial(
            fetch_batches, self.fetcher, self.settings, requests_df.columns
        )
        prepared_df = self._prepare(requests_df)
        if self.settings.workers:
            prepared_df = prepared_df.repartition(
                self.settings.workers, *requests_df.columns
            )
        return prepared_df.mapInArrow(fetch_fn, f"{request_schema}, {RESPONSE_SCHEMA}")

    def _prepare(self, requests_df: DataFrame) -> DataFrame:
        return requests_df


@dataclass(frozen=True)
class RecordedService(Service):
    """A service that replays previously landed responses so that a pull can run offline.

    Each request is joined to its recorded response, so the recording can be arbitrarily large.
    """

    recording: DataFrame
    key: Sequence[str]

    @classmethod
    def of_pages(cls, page_responses_df: DataFrame) -> RecordedService:
        return cls(
            ReplayFetcher(FetchResponse(404)),
            FetchSettings(),
            page_responses_df,
            PAGE_KEY,
        )

    @classmethod
    def of_credits(cls, credit_responses_df: DataFrame) -> RecordedService:
        fetcher = ReplayFetcher(FetchResponse(None, error="no answer"))
        return cls(fetcher, FetchSettings(), credit_responses_df, OCCURRENCE_KEY)

    def _prepare(self, requests_df: DataFrame) -> DataFrame:
        join_keys = list(self.key)
        responses_df = self.recording.dropDuplicates(join_keys).select(
            *join_keys, *named(recorded="struct(status, body, error)")
        )
        # Force a sort-merge join: response bodies are many times larger than their file sizes
        # suggest, so they must not be broadcast.
        return requests_df.join(responses_df.hint("merge"), join_keys, "left")


def build_page_requests(ranges_df: DataFrame) -> DataFrame:
    """Expand each inclusive ``run_id, first_page, last_page`` range into one request per page."""
    chunk_start_expr = f"explode(sequence(first_page, last_page, {_PAGES_PER_CHUNK}))"
    page_expr = (
        f"explode(sequence(start, least(start + {_PAGES_PER_CHUNK - 1}, last_page)))"
    )
    return (
        ranges_df.filter("first_page <= last_page")
        .select("run_id", "last_page", *named(start=chunk_start_expr))
        .repartition(
            ranges_df.sparkSession.sparkContext.defaultParallelism, "run_id", "start"
        )
        .select("run_id", *named(page=page_expr))
    )
