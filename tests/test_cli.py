"""End-to-end CLI tests, from landing zone responses to an extract."""

import json

from reelhouse.cli import CREDENTIAL_ENV_VAR, main
from reelhouse.sources.store import TableStore
from reelhouse.sources.tables import LandingZone
from tests.building import timestamp_at, make_credits, write_tables, make_pull_tables


def test_follow_merge_extract_and_query(spark, tmp_path, capsys):
    title_update = {
        "arrival_id": 1,
        "seen_at": timestamp_at(),
        "id": 7,
        "title": "Renamed",
    }
    pull_tables = make_pull_tables([(7, make_credits("Ari Vale")), (8, None)])
    source = write_tables(
        tmp_path / "source", **pull_tables, incoming_movies=[title_update]
    )
    catalog = str(tmp_path / "catalog")
    output = str(tmp_path / "output")

    assert main(["follow", "--once", "--landing", source, "--catalog", catalog]) == 0
    assert (
        main(["merge", "upsert-movies", "--input", source, "--catalog", catalog]) == 0
    )
    assert main(["extract", "movies", "--catalog", catalog]) == 0
    movies = json.loads(capsys.readouterr().out)
    assert [(movie["id"], movie["title"]) for movie in movies] == [
        (7, "Renamed"),
        (8, ""),
    ]

    assert (
        main(["sql", "SELECT upper(name) FROM movie_cast", "--catalog", catalog]) == 0
    )
    assert "ARI VALE" in capsys.readouterr().out

    assert (
        main(["query", "credit_coverage", "--input", catalog, "--output", output]) == 0
    )
    coverage = TableStore(spark, output).current().table("credit_coverage").first()
    assert (coverage.with_both, coverage.neither) == (1, 1)


def test_pull_records_errors_from_unreachable_service(spark, tmp_path, monkeypatch):
    # Use a dummy credential and an unsupported URL scheme so that every request fails.
    monkeypatch.setenv(CREDENTIAL_ENV_VAR, "madeup")
    url_args = [
        "--page-url",
        "x{credential}://feed/{page}",
        "--credits-url",
        "x://credits/{id}",
    ]
    assert (
        main(["pull", "--landing", str(tmp_path), "--page-pause", "0", *url_args]) == 0
    )
    errors = [row.error for row in LandingZone(spark, str(tmp_path)).pages().collect()]
    assert errors == ["URLError: <urlopen error unknown url type: x***>"] * 5


def test_unreachable_output_prints_error_and_exits_nonzero(spark, capsys):
    assert main(["load", "--landing", "anywhere", "--catalog", "nowhere://x/y"]) == 1
    assert "Cannot write to nowhere://x/y" in capsys.readouterr().err
