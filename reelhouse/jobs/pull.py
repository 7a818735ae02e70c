"""Ingest the feed, writing raw responses to the landing zone before they are parsed.

Repeating a request could return a different response, so downstream steps read only landed data.
"""

import time

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.jobs.refresh import utc_now
from reelhouse.operators.feed import extract_occurrences
from reelhouse.schemas import OCCURRENCE_KEY
from reelhouse.sources.remote import RecordedService, Service, build_page_requests
from reelhouse.sources.tables import LandingZone, table_path

FIRST_PAGE, LAST_PAGE = 1, 5


def run_pull(
    landing: LandingZone,
    feed_service: Service,
    credits_service: Service,
    first_page: int = FIRST_PAGE,
    last_page: int = LAST_PAGE,
    run_id: int | None = None,
) -> int:
    """Land a full pull and return its run id, by default its start time in epoch milliseconds.

    The run is recorded in ``pull_runs`` last, so an interrupted pull is never loaded.
    """
    run_id = time.time_ns() // 1_000_000 if run_id is None else run_id
    run_landing = landing.only(run_id)
    run_df = landing.spark.range(1, numPartitions=1).select(
        *named(run_id=f"{run_id}L", started_at=utc_now())
    )
    page_range = named(first_page=f"{first_page}L", last_page=f"{last_page}L")
    land_pages(run_landing, feed_service, run_df.select("run_id", *page_range))
    land_credits(run_landing, credits_service, run_landing.pages())
    finished_df = run_df.select("*", *named(finished_at=utc_now()))
    finished_df.write.mode("append").parquet(table_path(landing.location, "pull_runs"))
    return run_id


def replay_pull(recording: LandingZone, run_id: int, landing: LandingZone) -> None:
    """Replay a pull from its recorded responses instead of calling the remote services."""
    pages = recording.only(run_id).table("page_responses")
    credits = recording.only(run_id).table("credit_responses")
    last_page = pages.agg(*named(last_page="coalesce(max(page), 0)")).first().last_page
    services = RecordedService.of_pages(pages), RecordedService.of_credits(credits)
    run_pull(landing, *services, last_page=last_page, run_id=run_id)


def land_pages(landing: LandingZone, service: Service, page_ranges: DataFrame) -> None:
    """Fetch each ``run_id, first_page, last_page`` range, continuing past failed requests."""
    _write_responses(
        landing, "page_responses", service.fetch(build_page_requests(page_ranges))
    )


def land_credits(landing: LandingZone, service: Service, pages: DataFrame) -> None:
    """Fetch credits for each occurrence with a non-null id, without deduplicating ids."""
    requests = (
        extract_occurrences(pages)
        .filter("id IS NOT NULL")
        .select(*OCCURRENCE_KEY, "id")
    )
    _write_responses(landing, "credit_responses", service.fetch(requests))


def _write_responses(landing: LandingZone, table: str, responses: DataFrame) -> None:
    """Write responses as a new table or, for a single run, a new partition that loads can prune to.

    The target must not exist yet, so that a request never has two different responses. The files
    keep their ``run_id`` column for streaming readers, which cannot infer partitions that appear
    after they start.
    """
    path = table_path(landing.location, table)
    if landing.run_ids is not None:
        (run_id,) = landing.run_ids
        path = f"{path}/run_id={run_id}"
    responses.write.parquet(path)
