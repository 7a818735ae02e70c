"""Test the load rules on hand-crafted pulls, all loaded in a single pass."""

import pytest

from reelhouse.operators.feed import extract_occurrences
from tests.building import make_credits, make_pull_tables, table

A = make_credits("Ari Vale", "Bo Lind")
B = make_credits("Cy Ames")
MAX_LENGTH_NAME = "n" * 255
ALL_NULL = dict.fromkeys(
    ["title", "release_date", "popularity", "vote_average", "vote_count"]
)
EQUIVALENT_CREDITS = {
    **A,
    "cast": [{**member, "character": "Other"} for member in A["cast"][::-1] * 2],
}

PULLS = {
    "defaults": [
        ({"id": 1}, A),
        ({"id": 2, **ALL_NULL}, A),
        ({"title": "🎬" * 300}, A),
    ],
    "refusals": [
        ({"id": None}, A),
        ({"id": 1, "release_date": "9" * 51}, A),
        (1, B),
        (2, A),
    ],
    "members": [
        (1, {"cast": [{}], "crew": [{"job": "j" * 120}]}),
        (2, {**A, "cast": [*A["cast"], {"name": "Di", "character": None}]}),
    ],
    "duplicates": [
        ({"id": 7, "title": "First"}, A),
        ({"id": 7, "title": "Later"}, A),
        (7, EQUIVALENT_CREDITS),
    ],
    "compared_with_base_only": [(7, A), (7, B), (7, B)],
    "compared_raw": [
        *((10, make_credits(name)) for name in ("Ari", "ARI")),
        *((20, make_credits(MAX_LENGTH_NAME + suffix)) for suffix in "ab"),
        *(
            (30, {"cast": [member]})
            for member in ({}, {"name": None}, None, {"name": ""})
        ),
    ],
    "failed_fetch": [(7, A), (7, None)],
    "load_order": [(7, A), (8, A), (8, make_credits("Of 8")), (7, B), (7, B)],
    "late_real_id": [(7, A), (7, B), ({"id": 1000007, "title": "Real"}, A)],
}


def get_ids(rows) -> list[int]:
    return [row.id for row in rows]


def test_feed_order_is_preserved_for_page_numbers_beyond_32_bits(spark):
    pull = make_pull_tables([(7, A), (8, A), (9, A)], page_size=1)
    pages = [{**row, "page": 2**40 - row["page"]} for row in pull["page_responses"]]
    occurrences_df = extract_occurrences(table(spark, "page_responses", pages))
    assert get_ids(occurrences_df.orderBy("seq").collect()) == [9, 8, 7]
