"""Transform feed pages into movie rows.

An *entry* is any element of a page's ``results``; an *occurrence* is an entry that is a JSON
object. ``seq`` orders the entries of one run by page and position.
"""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.json import has_key, to_integer, to_number
from reelhouse.functions.text import truncate
from reelhouse.operators.responses import decode_bodies
from reelhouse.operators.skew import with_preceding_totals
from reelhouse.schemas import OCCURRENCE_KEY, PAGE_KEY, RELEASE_DATE_LIMIT, TITLE_LIMIT

MAX_ENTRIES_PER_PAGE = 2**22
PAGES_PER_BLOCK = 128

# Default values for keys missing from an entry. An explicit null stays null.
MOVIE_DEFAULTS = {
    "release_date": "''",
    "popularity": "0",
    "vote_average": "0",
    "vote_count": "0",
}

_MEASURE_PARSERS = {
    "popularity": to_number,
    "vote_average": to_number,
    "vote_count": to_integer,
}


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode parseable pages into one row per entry, adding ``pos``, ``seq`` and ``id``.

    ``entry`` is null for an element that is not an object. ``id`` is 0 if the key is missing and
    null if its value is invalid. Pages are not deduplicated.
    """
    parsed_id = to_integer("entry['id']")
    movie_id = f"IF(NOT {has_key('entry', 'id')}, 0, {parsed_id})"
    checked_pos = (
        f"IF(pos < {MAX_ENTRIES_PER_PAGE}, pos, raise_error('Page too long to number'))"
    )
    return (
        decode_bodies(pages, "results")
        .selectExpr(*pages.columns, "posexplode(results_list) AS (pos, entry)")
        .select(
            "*",
            *named(seq=f"page * {MAX_ENTRIES_PER_PAGE} + {checked_pos}", id=movie_id),
        )
    )


def get_distinct_entries(pages: DataFrame) -> DataFrame:
    """Deduplicate pages on the page key, then apply ``explode_pages``."""
    return explode_pages(pages.dropDuplicates(PAGE_KEY))


def extract_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per occurrence with its untruncated title. Repeated ids are kept."""
    occurrences = get_distinct_entries(pages).filter("entry IS NOT NULL")
    return occurrences.select(
        *OCCURRENCE_KEY, "seq", "id", *named(title="entry['title']")
    )


def validate_entries(pages: DataFrame) -> DataFrame:
    """Return every entry with its typed attributes and rejection reason (``refusal``), if any.

    Attributes are null where their key is missing; ``absent`` flags those for ``fill_defaults``.
    ``content`` holds the JSON of rejected entries.
    """
    measure_exprs = {
        name: parse(f"entry['{name}']") for name, parse in _MEASURE_PARSERS.items()
    }
    absent_flags = ", ".join(
        f"NOT {has_key('entry', name)} AS {name}" for name in MOVIE_DEFAULTS
    )
    attribute_exprs = {
        "title": truncate("entry['title']", TITLE_LIMIT),
        "release_date": "entry['release_date']",
        **measure_exprs,
        "absent": f"struct({absent_flags})",
    }
    has_invalid_measure = " OR ".join(
        f"({name} IS NULL AND entry['{name}'] IS NOT NULL)" for name in measure_exprs
    )
    rejection_reason = f"""CASE
        WHEN entry IS NULL THEN 'not_object'
        WHEN id IS NULL THEN 'bad_id'
        WHEN length(release_date) > {RELEASE_DATE_LIMIT} THEN 'long_date'
        WHEN {has_invalid_measure} THEN 'bad_measure'
    END"""
    entry_json = (
        "coalesce(get_json_object(body, concat('$.results[', pos, ']')), 'null')"
    )
    # Use a generator so that predicate pushdown does not copy the casts into filters on `refusal`.
    typed_fields = ", ".join(
        f"{sql} AS {name}" for name, sql in attribute_exprs.items()
    )
    return (
        get_distinct_entries(pages)
        .selectExpr("*", f"inline(array(struct({typed_fields})))")
        .select("*", *named(refusal=rejection_reason))
        .select(
            *OCCURRENCE_KEY,
            "seq",
            "id",
            *attribute_exprs,
            "refusal",
            *named(content=f"IF(refusal IS NULL, NULL, {entry_json})"),
        )
    )


def fill_defaults(entries: DataFrame) -> DataFrame:
    """Apply ``MOVIE_DEFAULTS`` to the attributes whose keys were missing."""
    fill_exprs = {
        name: f"IF(absent.{name}, {default}, {name})"
        for name, default in MOVIE_DEFAULTS.items()
    }
    return entries.selectExpr(
        *(f"{fill_exprs.get(name, name)} AS {name}" for name in entries.columns)
    )


def aggregate_occurrences_by_id(occurrences: DataFrame) -> DataFrame:
    """Return the occurrence count and the first and last occurrence per run and non-null id."""
    return (
        occurrences.filter("id IS NOT NULL")
        .groupBy("run_id", "id")
        .agg(
            *named(
                occurrences="count(*)",
                first_page="min(page)",
                first_pos="min_by(pos, seq)",
                last_page="max(page)",
                last_pos="max_by(pos, seq)",
                base_title="min_by(title, seq)",
            )
        )
    )


def add_feed_row_number(
    df: DataFrame, output_col: str, page_col: str = "page", pos_col: str = "pos"
) -> DataFrame:
    """Add a 1-based row number per run, ordered by page and position, to a materialized ``df``."""
    block_expr = f"{page_col} DIV {PAGES_PER_BLOCK}"
    offsets_df = with_preceding_totals(
        df, ["run_id"], [page_col, pos_col], block_expr, earlier=("sum", "1")
    )
    return offsets_df.select(*df.columns, *named(**{output_col: "earlier + 1"}))
