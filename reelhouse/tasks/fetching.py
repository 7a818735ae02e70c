"""Send each partition's requests sequentially, with rate limiting."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

import pyarrow as pa


class FetchResponse(NamedTuple):
    status: int | None
    body: str | None = None
    error: str | None = None


class RequestFailed(Exception):
    """Raised when a request fails without a status code. Holds any partial response body."""

    def __init__(self, error: str | None, body: str | None = None):
        super().__init__(error)
        self.answer = FetchResponse(None, body, error)


@dataclass(frozen=True)
class FetchSettings:
    """Request and rate limit settings for the remote service.

    ``workers`` is the number of tasks that send requests; None keeps the existing partitioning.
    Each task waits ``pause_seconds`` after every request, or longer if the combined rate would
    exceed ``requests_per_second``. The ``credential`` is redacted from all landed data.
    """

    locale: str = "en-US"
    timeout_seconds: float = 10.0
    pause_seconds: float = 0.0
    requests_per_second: float | None = None
    workers: int | None = None
    credential: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if self.requests_per_second and not self.workers:
            raise ValueError(
                "A request rate can only be kept with a fixed number of workers"
            )

    def seconds_to_wait(self, elapsed: float) -> float:
        interval = (
            self.workers / self.requests_per_second if self.requests_per_second else 0.0
        )
        return max(self.pause_seconds, interval - elapsed)

    def redact(self, text: str | None) -> str | None:
        if text and self.credential:
            for secret in (
                self.credential,
                urllib.parse.quote(self.credential, safe=""),
            ):
                text = text.replace(secret, "***")
        return text


Fetcher = Callable[[Mapping[str, Any], FetchSettings], FetchResponse]
"""Returns the response for one request row. Any exception is recorded as that request's error."""


@dataclass(frozen=True)
class HttpFetcher:
    """GETs a URL template filled with the request's columns, ``locale`` and ``credential``."""

    url_template: str

    def __call__(
        self, request: Mapping[str, Any], settings: FetchSettings
    ) -> FetchResponse:
        params = {
            **request,
            "locale": settings.locale,
            "credential": settings.credential,
        }
        encoded = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in params.items()
        }
        try:
            response = urllib.request.urlopen(
                self.url_template.format(**encoded), timeout=settings.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return FetchResponse(
                response.status, response.read().decode(errors="replace")
            )


@dataclass(frozen=True)
class ReplayFetcher:
    """Replays the response in the request's ``recorded`` column, or ``fallback`` if it is null."""

    fallback: FetchResponse

    def __call__(
        self, request: Mapping[str, Any], settings: FetchSettings
    ) -> FetchResponse:
        response = (
            self.fallback
            if request["recorded"] is None
            else FetchResponse(**request["recorded"])
        )
        if response.status is None:
            raise RequestFailed(response.error, response.body)
        return response


_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        "fetched_at": pa.timestamp("us"),
    }
)


def send(
    fetcher: Fetcher, settings: FetchSettings, request: Mapping[str, Any]
) -> dict[str, Any]:
    """Send one request without retries and return the response or error as a row."""
    start_time = time.monotonic()
    try:
        response = fetcher(request, settings)
    except RequestFailed as failure:
        response = failure.answer
    except Exception as error:
        response = FetchResponse(None, error=f"{type(error).__name__}: {error}")
    fetched_at = datetime.now(UTC).replace(tzinfo=None)
    if delay := settings.seconds_to_wait(time.monotonic() - start_time):
        time.sleep(delay)
    return {
        "status": response.status,
        "body": settings.redact(response.body),
        "error": settings.redact(response.error),
        "fetched_at": fetched_at,
    }


def fetch_batches(
    fetcher: Fetcher,
    settings: FetchSettings,
    kept: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send each request and yield batches of its ``kept`` columns plus the response columns."""
    for batch in batches:
        response_rows = [
            send(fetcher, settings, request) for request in batch.to_pylist()
        ]
        responses = pa.RecordBatch.from_pylist(response_rows, _RESPONSE_ARROW_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            batch.select(kept).columns + responses.columns,
            kept + responses.schema.names,
        )
