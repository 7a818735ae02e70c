"""Tests for decoding JSON response bodies. The malformed bodies are synthetic."""

import json

from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelhouse.functions.json import to_integer, to_number
from reelhouse.functions.movies import RELEASE_DATE
from reelhouse.functions.text import composite_key
from reelhouse.operators.feed import validate_entries
from reelhouse.operators.responses import decode_bodies
from reelhouse.sources.tables import create_small_table
from tests.building import table


def evaluate(spark, expression: str, column: str, values: list) -> dict:
    df = create_small_table(
        spark, [{column: value} for value in values], f"{column} string"
    )
    return dict(df.selectExpr(column, expression).collect())


def collect_decoded_bodies(spark, bodies: list) -> dict:
    pages = table(
        spark, "page_responses", [{"status": 200, "body": body} for body in bodies]
    )
    rows = decode_bodies(pages, "results").collect()
    return {row.body: (row.fetch_ok, row.results_list) for row in rows}


def test_body_must_be_exactly_one_valid_json_object(spark):
    valid = '{"results": [{"id": 1}]}'
    malformed = [
        None,
        "",
        " ",
        "null",
        "3",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
    ]
    malformed += [
        valid + suffix
        for suffix in ("x", "}", "]", "]}", ",", valid, f",{valid}", '],"bytes":1}')
    ]
    malformed += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        "{a: 1}",
    ]
    malformed += ['{"results": [3]} x', '{"results": [3]']
    assert collect_decoded_bodies(spark, malformed) == dict.fromkeys(
        malformed, (False, None)
    )
    assert collect_decoded_bodies(spark, [f"\n {valid}\t"]) == {
        f"\n {valid}\t": (True, [{"id": "1"}])
    }


def test_non_object_elements_decode_to_null_without_affecting_others(spark):
    body = '{"results": [1, "{}", [], null, {"id": 2, "title": null, "inner": {"id": 3}}, true]}'
    movie = {"id": "2", "title": None, "inner": '{"id":3}'}
    assert collect_decoded_bodies(spark, [body])[body] == (
        True,
        [None, None, None, None, movie, None],
    )


def test_missing_or_non_array_results_decode_to_null(spark):
    bodies = [
        "{}",
        '{"results": null}',
        '{"results": "[]"}',
        '{"results": {}}',
        '{"Results": []}',
    ]
    assert collect_decoded_bodies(spark, bodies) == dict.fromkeys(bodies, (True, None))


json_objects = st.dictionaries(st.text(), st.none() | st.text(), max_size=4)
json_elements = (
    json_objects
    | st.none()
    | st.integers()
    | st.text()
    | st.lists(json_objects, max_size=2)
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(json_elements, max_size=5), min_size=5, max_size=30),
    st.booleans(),
)
def test_decoded_objects_match_python_json(spark, pages, ensure_ascii):
    expected = {
        json.dumps({"results": page}, ensure_ascii=ensure_ascii): (
            True,
            [element if isinstance(element, dict) else None for element in page],
        )
        for page in pages
    }
    assert collect_decoded_bodies(spark, list(expected)) == expected


JSON_NUMBER = r"-?(0|[1-9][0-9]{0,20})([.](0{1,18}|[0-9]{1,18}))?([eE][0-9])?"
json_numbers = st.from_regex(JSON_NUMBER, fullmatch=True)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(json_numbers, min_size=40, max_size=40))
@example(
    [
        "7.0",
        "12345678.0",
        "7.0000000000000001",
        "20000000.0",
        "9007199254740993.0",
        "-0.0",
    ]
)
def test_non_object_element_does_not_change_parsed_values_or_validation(
    spark, number_literals
):
    movies = ", ".join(
        f'{{"id": {number}}}, {{"vote_count": {number}, "popularity": {number}}}'
        for number in number_literals
    )
    pages = [
        {
            "run_id": run_id,
            "page": 1,
            "status": 200,
            "body": f'{{"results": [{movies}{suffix}]}}',
        }
        for run_id, suffix in enumerate(["", ", 3"])
    ]
    validated_df = validate_entries(table(spark, "page_responses", pages)).orderBy(
        "run_id", "pos"
    )
    rows = validated_df.drop("run_id").collect()
    assert rows[: 2 * len(number_literals)] == rows[2 * len(number_literals) : -1]


def test_parses_integers(spark):
    expected = {"7": 7, "-7": -7, "70.00": 70, str(2**63 - 1): 2**63 - 1}
    expected |= {"1.2345678E7": 12345678, "1e3": 1000, f"{2**53}.0": None, "7d": None}
    expected |= dict.fromkeys([None, "", "7.5", "true", "7L", "lead", str(2**63)])
    assert evaluate(spark, to_integer("value"), "value", list(expected)) == expected


def test_parses_numbers(spark):
    expected = {"7": 7.0, "-0.25": -0.25, "1.0E7": 1e7}
    expected |= dict.fromkeys(
        [None, "", "n/a", "NaN", "Infinity", "1d", "0x1p3", "1e999"]
    )
    assert evaluate(spark, to_number("value"), "value", list(expected)) == expected


def test_release_date_accepts_only_valid_iso_dates(spark):
    expected = {" 2000-02-29 ": "2000-02-29", "0001-01-01": "0001-01-01"}
    expected |= dict.fromkeys(
        ["1999", "1999-2-3", "1900-02-29", "0000-01-01", "TBA", "", None]
    )
    expected |= dict.fromkeys(
        ["2000-01-01T00:00", "2000-01-01\n", "\t2000-01-01", "２０００-01-01"]
    )
    assert (
        evaluate(spark, f"string({RELEASE_DATE})", "release_date", list(expected))
        == expected
    )


def test_composite_keys_do_not_collide(spark):
    values = [None, "", ":", "a", "a:", ":a", "-1", "1:a", "0"]
    pairs = [{"x": x, "y": y} for x in values for y in values]
    keys = create_small_table(spark, pairs, "x string, y string").selectExpr(
        composite_key(["x", "y"])
    )
    assert keys.distinct().count() == len(pairs)
