"""Tests for the pull job and fetchers. No network is used; the hosts and credential are fake."""

import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest

from reelhouse.jobs.pull import run_pull
from reelhouse.sources.remote import Service
from reelhouse.sources.tables import LandingZone
from reelhouse.streaming.responses import CreditMatcher, FetchHealth
from reelhouse.tasks import fetching
from reelhouse.tasks.fetching import FetchResponse, FetchSettings, HttpFetcher

SECRET = "not/a real key"


def test_pull_sends_one_request_per_page_and_occurrence_despite_failures(
    spark, tmp_path, store
):
    log_path = tmp_path / "requests.log"

    def log_request(line: str) -> None:
        with log_path.open("a") as file:
            file.write(f"{line}\n")

    def fetch_page(request, settings):
        log_request(f"page {request['page']} {settings.locale}")
        if request["page"] == 2:
            raise TimeoutError(f"no answer to key={settings.credential}")
        return FetchResponse(200, json.dumps({"results": [{"id": 7}, {"id": None}]}))

    def fetch_credits(request, settings):
        log_request(f"credits {request['id']}")
        return FetchResponse(401, f"bad key {settings.credential}")

    options = {"locale": "de-DE", "credential": SECRET}
    services = Service.feed(fetch_page, **options), Service.credits(
        fetch_credits, **options
    )
    landing = LandingZone(spark, str(tmp_path / "landing"))
    run_id = run_pull(landing, *services, last_page=3)

    assert landing.latest_finished_run() == run_id
    assert sorted(
        map(tuple, landing.pages().select("page", "status", "error").collect())
    ) == [
        (1, 200, None),
        (2, None, "TimeoutError: no answer to key=***"),
        (3, 200, None),
    ]
    assert [row.body for row in landing.credits().collect()] == ["bad key ***"] * 2
    health_df = FetchHealth(landing.location, store).catch_up()
    assert dict(health_df.groupBy("source").sum("requests").collect()) == {
        "page": 3,
        "credits": 2,
    }
    matched_df = CreditMatcher(landing.location, store).catch_up()
    assert [row.run_id for row in matched_df.collect()] == [run_id] * 2
    expected = ["credits 7"] * 2 + [f"page {page} de-DE" for page in (1, 2, 3)]
    assert sorted(log_path.read_text().splitlines()) == expected


def test_http_fetcher_formats_url_template_and_returns_error_responses(monkeypatch):
    def fake_urlopen(url, timeout):
        body = io.BytesIO(f"{url} within {timeout}".encode())
        if "/8?" in url:
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, body)
        return urllib.response.addinfourl(body, {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetcher = HttpFetcher("https://films.example/{id}?lang={locale}&key={credential}")
    settings = FetchSettings(credential=SECRET)
    responses = [
        fetching.send(fetcher, settings, {"id": movie_id}) for movie_id in (7, 8)
    ]
    assert [(response["status"], response["body"]) for response in responses] == [
        (200, "https://films.example/7?lang=en-US&key=*** within 10.0"),
        (429, "https://films.example/8?lang=en-US&key=*** within 10.0"),
    ]
    assert SECRET not in repr(settings)


def test_rate_limit_is_split_across_workers():
    settings = FetchSettings(requests_per_second=8, workers=4)
    assert (settings.seconds_to_wait(0.125), settings.seconds_to_wait(3)) == (0.375, 0)
    assert FetchSettings(pause_seconds=0.5).seconds_to_wait(3) == 0.5
    with pytest.raises(ValueError, match="number of workers"):
        FetchSettings(requests_per_second=8)
