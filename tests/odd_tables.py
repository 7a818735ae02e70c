"""Generate small input tables with a high density of edge cases and data quality issues.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
from random import Random

from tests.building import timestamp_at, assign_ids

ABSENT = object()

NAMES = [
    *(f"Person {letter}" for letter in "ABCDEFGHIJKL"),
    *("Zoë Marsh", "Zoë Marsh", "ZOE MARSH", " zoe  marsh\t", "😀", "～"),
    *("", "  ", "\t", "́", "a:b", 'say "hi"\n', "x" * 300, "x" * 299 + "y"),
]
TITLES = [
    "Harbor",
    " harbor ",
    "HARBOR",
    "Ñandú",
    "",
    "  ",
    "two\nlines",
    "🎬" * 300,
    None,
]
DATES = [
    *(
        "1999-12-31",
        " 1999-12-31",
        "2000-01-01 ",
        "2000-02-29",
        "2001-03-04",
        "2001-03-05",
    ),
    *(
        "2002-03-01",
        "2005-07-07",
        "1582-10-10",
        "1999-02-30",
        "0000-01-01",
        "1999-2-3",
        "1999",
    ),
    *(
        "2000-01-01\n",
        "\t2000-01-01",
        "2000-01-01T10:00",
        "TBA",
        "",
        None,
        "9" * 50,
        "9" * 51,
    ),
]
JOBS = [
    "Director",
    "Director",
    "Director",
    "director",
    "Director ",
    "Editor",
    "",
    "j" * 120,
]
DEPARTMENTS = ["Directing", "Editing", "editing", "", " ", "d" * 120]
POPULARITIES = [0.0, 1.5, 1.5, 7.25, 80.125, 1e7, -1.0, None]
RATINGS = [0.0, 5.5, 7.5, 7.5, 10.0, 10.5, -1.0, None]
VOTES = [0, 49, 50, 50, 900, 2**40, -1, None]

# Consecutive ids, ids that collide with variant ids, and ids whose variants straddle 2**20.
FEED_IDS = [
    7,
    7,
    7,
    8,
    9,
    "9",
    -5,
    48575,
    48575,
    10**6,
    1000007,
    1000009,
    1048576,
    2000008,
    2**40,
]
BAD_IDS = [ABSENT, ABSENT, None, "draft-1", 7.5, True, 2**70, "", {"id": 7}]
BAD_NUMBERS = [ABSENT, ABSENT, None, "12", "2.5", 3.0, "n/a", "NaN", "1d", "", [1]]
NON_OBJECT_VALUES = [None, 3, "text", '{"id": 7}', []]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    "{'results': []}",
    '{"a": "\t"}',
    "{}{}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        **_generate_landing_tables(random),
        **_generate_catalog_tables(random),
        **_generate_incoming_tables(random),
    }


def _maybe_edge_case(
    random: Random, default: object, edge_cases: list, rate: float = 0.08
) -> object:
    return random.choice(edge_cases) if random.random() < rate else default


def _random_object(random: Random, **values: object) -> object:
    present_fields = [
        (key, value) for key, value in values.items() if value is not ABSENT
    ]
    random.shuffle(present_fields)
    return _maybe_edge_case(
        random, dict(present_fields), [*NON_OBJECT_VALUES, {}], 0.04
    )


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 4)
    random.shuffle(rows)
    return rows


def _random_movie_entry(random: Random) -> object:
    return _random_object(
        random,
        id=_maybe_edge_case(random, random.choice(FEED_IDS), BAD_IDS, 0.15),
        title=random.choice([*TITLES, ABSENT]),
        release_date=random.choice([*DATES, ABSENT, ABSENT]),
        popularity=_maybe_edge_case(
            random, random.choice(POPULARITIES), BAD_NUMBERS, 0.2
        ),
        vote_average=_maybe_edge_case(random, random.choice(RATINGS), BAD_NUMBERS, 0.2),
        vote_count=_maybe_edge_case(random, random.choice(VOTES), BAD_NUMBERS, 0.2),
        series=_maybe_edge_case(random, ABSENT, [{"id": 1, "title": "Inner"}]),
        ID=_maybe_edge_case(random, ABSENT, [99]),
    )


def _random_credits_document(random: Random) -> dict:
    def pick_text(choices: list) -> object:
        return _maybe_edge_case(random, random.choice(choices), [ABSENT, ABSENT, None])

    def pick_number() -> object:
        return _maybe_edge_case(
            random, random.randrange(3), [ABSENT, None, "1", "lead", 1.5], 0.15
        )

    cast = [
        _random_object(
            random,
            cast_id=pick_number(),
            name=pick_text(NAMES),
            character=pick_text(NAMES),
            order=pick_number(),
        )
        for _ in range(random.randrange(4))
    ]
    crew = [
        _random_object(
            random,
            department=pick_text(DEPARTMENTS),
            job=pick_text(JOBS),
            name=pick_text(NAMES),
        )
        for _ in range(random.randrange(3))
    ]
    return {"cast": cast, "crew": crew}


def _random_response(random: Random, document: dict) -> dict:
    corrupted_document = {
        key: _maybe_edge_case(random, value, [ABSENT, None, "[]", {"0": {}}], 0.05)
        for key, value in document.items()
    }
    body = json.dumps(
        {
            key: value
            for key, value in corrupted_document.items()
            if value is not ABSENT
        },
        ensure_ascii=random.random() < 0.5,
        indent=random.choice([None, 1]),
    )
    status = _maybe_edge_case(random, 200, [None, 203, 429, 500])
    return {
        "status": status,
        "body": _maybe_edge_case(
            random, body, [*MALFORMED_BODIES, body[:-1], body + "]", body + " x"], 0.1
        ),
        "error": "timed out" if status is None else None,
        "fetched_at": timestamp_at(
            random.randrange(4) / 12, random.choice([-1, 0, 123_456])
        ),
    }


def _generate_landing_tables(random: Random) -> dict[str, list[dict]]:
    documents = [_random_credits_document(random) for _ in range(40)]
    page_responses = [
        {
            "run_id": 3,
            "page": 2,
            "status": 200,
            "body": "{}",
            "fetched_at": timestamp_at(),
        }
    ]
    credit_responses = []
    for run_id in (1, 2, 4, 6, 7, 9):
        for page in (1, 2, 3, 5, 6, 1030):
            entries = [
                _random_movie_entry(random) for _ in range(random.randrange(4, 12))
            ]
            page_responses.append(
                {
                    "run_id": run_id,
                    "page": page,
                    **_random_response(random, {"results": entries}),
                }
            )
            for pos in random.sample(range(len(entries) + 1), len(entries)):
                payload = {
                    credit_type: _maybe_edge_case(random, documents[0], documents, 0.4)[
                        credit_type
                    ]
                    for credit_type in ("cast", "crew")
                }
                payload["cast"] = _maybe_edge_case(
                    random, payload["cast"], [payload["cast"][::-1] * 2], 0.3
                )
                requested_id = random.choice([7, 7, 8, 9, 2**40, None])
                key = {"run_id": run_id, "page": page, "pos": pos, "id": requested_id}
                credit_responses.append({**key, **_random_response(random, payload)})
    runs = [
        {
            "run_id": run_id,
            "started_at": timestamp_at(),
            "finished_at": None if run_id in (1, 7) else timestamp_at(1),
        }
        for run_id in range(1, 8)
    ]
    return {
        "pull_runs": runs,
        "page_responses": _with_duplicates(random, page_responses),
        "credit_responses": _with_duplicates(random, credit_responses),
    }


def _random_movie_values(random: Random) -> dict:
    return {
        "title": random.choice(TITLES),
        "release_date": random.choice(DATES + DATES[:8] * 3),
        "popularity": random.choice(POPULARITIES),
        "vote_average": random.choice(RATINGS),
        "vote_count": random.choice(VOTES),
    }


def _random_cast_member(random: Random) -> dict:
    return {
        "cast_id": random.choice([1, 2, None]),
        "name": _maybe_edge_case(random, random.choice(NAMES), [None], 0.04),
        "character_name": _maybe_edge_case(
            random, random.choice(NAMES[-9:]), [None], 0.04
        ),
        "cast_order": random.choice([0, 0, 1, -1, None]),
    }


def _random_crew_member(random: Random) -> dict:
    return {
        "department": _maybe_edge_case(
            random, random.choice(DEPARTMENTS), [None], 0.04
        ),
        "job": _maybe_edge_case(random, random.choice(JOBS), [None], 0.04),
        "name": _maybe_edge_case(random, random.choice(NAMES[8:]), [None], 0.04),
    }


def _generate_catalog_tables(random: Random) -> dict[str, list[dict]]:
    ids = [-3, 0, *range(1, 60), 2**40]
    cast, crew, templates = [], [], []
    for movie_id in [*ids[:-12], 2**40, None, 777]:
        new_credits = (
            [_random_cast_member(random) for _ in range(random.randrange(9))],
            [_random_crew_member(random) for _ in range(random.randrange(5))],
        )
        templates.append(
            _maybe_edge_case(random, new_credits, templates or [new_credits], 0.3)
        )
        cast += [{"movie_id": movie_id, **member} for member in templates[-1][0]]
        crew += [{"movie_id": movie_id, **member} for member in templates[-1][1]]
    # Add one co-star chain connected to the main graph and one disconnected from it.
    chains = {
        50: ("Person A", "Far 1"),
        51: ("Far 1", "Far 2"),
        53: ("Lone 1", "Lone 2"),
    }
    cast += [
        {"movie_id": movie, "name": name} for movie in chains for name in chains[movie]
    ]
    crew += [{"movie_id": 52, "name": "Lone 2"}, {"movie_id": 54, "name": "Hermit"}]
    return {
        "movies": [
            {"id": movie_id, **_random_movie_values(random)} for movie_id in ids
        ],
        "movie_cast": assign_ids(_with_duplicates(random, cast)),
        "movie_crew": assign_ids(_with_duplicates(random, crew)),
    }


def _generate_incoming_tables(random: Random) -> dict[str, list[dict]]:
    def random_members(make_member) -> list | None:
        members = [
            _maybe_edge_case(random, make_member(random), [None])
            for _ in range(random.randrange(4))
        ]
        return _maybe_edge_case(random, members, [None, members * 2], 0.2)

    ids = [1, 1, 1, 2, 3, 4, 2**40, 500, 501, None]
    movie_updates = [
        {
            "seen_at": timestamp_at(
                random.randrange(40) * 12, random.choice([0, 0, 0, 1])
            ),
            "id": random.choice(ids),
            **_random_movie_values(random),
            **_maybe_edge_case(
                random, {}, [{"title": None, "release_date": None}], 0.5
            ),
        }
        for _ in range(150)
    ]
    credit_updates = [
        {
            "seen_at": timestamp_at(random.randrange(3)),
            "movie_id": random.choice(ids),
            "cast_members": random_members(_random_cast_member),
            "crew_members": random_members(_random_crew_member),
        }
        for _ in range(50)
    ]
    return {
        "incoming_movies": _with_duplicates(
            random, assign_ids(movie_updates, "arrival_id")
        ),
        "incoming_credits": _with_duplicates(
            random, assign_ids(credit_updates, "arrival_id")
        ),
    }
