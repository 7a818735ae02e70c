from reelhouse.llm.boilerplate import remove_boilerplate
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    with_conflicting_columns,
)

INPUT_SCHEMA = "doc_id bigint, source string, text string"


def test_counts_lines_near_threshold_exactly(spark):
    # At several hundred sites an approximate count is off by dozens, too coarse for these cases.
    site_counts = [1, 300, *range(590, 611), 1_000]
    rows = [
        (
            site,
            f"site {site}",
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
        )
        for site in range(1_000)
    ]
    cleaned_df = remove_boilerplate(
        make_dataframe(spark, INPUT_SCHEMA, rows), min_sites=600
    )
    expected = {
        site: "\n".join(f"on {n} sites" for n in site_counts if site < n < 600)
        for site in range(1_000)
    }
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_handles_edge_cases(spark):
    long_lines = [f"line {i}" for i in range(40_000)]
    cases = [
        ((1, "a", "Menu\nown words\n\nMenu"), ("own words\n", 4, 2)),
        ((2, "b", " Menu\r\n\nmenu"), ("\nmenu", 3, 1)),
        ((3, "c", "Menu"), ("", 1, 1)),
        ((3, "c", "Menu"), ("", 1, 1)),
        ((3, "c", "same id\n\nMenu"), ("same id\n", 3, 1)),
        ((None, None, "Menu\ntwo sites"), ("two sites", 2, 1)),
        *[((4, site, "two sites"), ("two sites", 1, 0)) for site in "aaaabbbb"],
        ((5, "a", None), (None, 0, 0)),
        ((6, "a", ""), ("", 1, 0)),
        (
            (7, "a", "\nMenu\n".join(long_lines)),
            ("\n".join(long_lines), 79_999, 39_999),
        ),
    ]
    documents_df = with_conflicting_columns(
        make_dataframe(spark, INPUT_SCHEMA, [row for row, _ in cases])
    )
    # The filter keeps every row. If it made the work quadratic, the long text would take minutes.
    cleaned_rows = (
        remove_boilerplate(documents_df, min_sites=3)
        .filter("nvl(text, '') <> '?'")
        .collect()
    )
    assert_same_rows(
        [
            (row.doc_id, row.source, row.text, row.n_lines, row.n_removed)
            for row in cleaned_rows
        ],
        [(*row[:2], *expected) for row, expected in cases],
    )
    assert {
        cleaned_rows[0][name] for name in CONFLICTING_COLUMNS if name != "n_lines"
    } == {"extra"}


def test_keep_first_preserves_first_copy_of_syndicated_article(spark):
    rows = [(None, "a", "Story"), (7, "b", "Story\nMenu"), (8, "c", "Menu\nown\nStory")]
    cleaned_df = remove_boilerplate(
        make_dataframe(spark, INPUT_SCHEMA, rows), min_sites=2, keep_first=True
    )
    texts = dict(cleaned_df.select("doc_id", "text").collect())
    assert texts == {None: "", 7: "Story\nMenu", 8: "own"}


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_dataframe(spark, INPUT_SCHEMA, [])).collect() == []
