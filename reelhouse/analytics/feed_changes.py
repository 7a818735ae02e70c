"""Track changes in the source feed between ingestion runs."""

from pyspark.sql import DataFrame

from reelhouse.functions import members, named
from reelhouse.operators.credits import decode_credits
from reelhouse.operators.feed import (
    aggregate_occurrences_by_id,
    add_feed_row_number,
    extract_occurrences,
)
from reelhouse.operators.responses import decode_bodies
from reelhouse.schemas import OCCURRENCE_KEY, PAGE_KEY, CREDIT_TYPES
from reelhouse.scratch import materialize


def compute_rank_changes(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each movie's feed rank change between consecutive finished, non-empty runs."""
    finished_pages = pages.join(
        runs.filter("finished_at IS NOT NULL"), "run_id", "left_semi"
    )
    first_occurrences = materialize(
        aggregate_occurrences_by_id(extract_occurrences(finished_pages)).select(
            "run_id", "id", "first_page", "first_pos"
        )
    )
    # One row per run, so this window needs no partitioning.
    adjacent_runs = (
        first_occurrences.select("run_id")
        .distinct()
        .selectExpr(
            "run_id",
            "lag(run_id) OVER (ORDER BY run_id) AS earlier",
            "lead(run_id) OVER (ORDER BY run_id) AS later",
        )
    )
    stack_expr = """stack(2,
        run_id, earlier, place, bigint(NULL),
        later, run_id, bigint(NULL), place
    ) AS (run_id, previous_run_id, feed_rank, previous_rank)"""
    movement = """CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN feed_rank IS NULL THEN 'left'
        WHEN feed_rank < previous_rank THEN 'up'
        WHEN feed_rank > previous_rank THEN 'down'
        ELSE 'same'
    END"""
    return (
        add_feed_row_number(first_occurrences, "place", "first_page", "first_pos")
        .join(adjacent_runs, "run_id")
        .selectExpr("id", stack_expr)
        .filter("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
        .groupBy("run_id", "id", "previous_run_id")
        .agg(*named(feed_rank="max(feed_rank)", previous_rank="max(previous_rank)"))
        .select("*", *named(movement=movement))
    )


def compute_credit_changes(responses: DataFrame) -> DataFrame:
    """Count credits added and removed per movie since its previous run with a complete response."""
    credit_sets = ", ".join(
        f"{members.identity_keys(f'{credit_type.name}_list', credit_type)} AS {credit_type.name}_set"
        for credit_type in CREDIT_TYPES
    )
    run_window = "OVER (PARTITION BY id ORDER BY run_id)"
    diff_exprs = {
        f"{credit_type.name}_{change}": (
            f"bigint(size(array_except({left}.{credit_type.name}_set, {right}.{credit_type.name}_set)))"
        )
        for credit_type in CREDIT_TYPES
        for change, left, right in (
            ("added", "newer", "older"),
            ("removed", "older", "newer"),
        )
    }
    return (
        decode_credits(responses.filter("id IS NOT NULL AND status = 200"))
        .filter("cast_list IS NOT NULL AND crew_list IS NOT NULL")
        .select("id", *OCCURRENCE_KEY, *named(sets=f"struct({credit_sets})"))
        .groupBy("id", "run_id")
        .agg(*named(newer="min_by(sets, struct(page, pos))"))
        .select(
            "*",
            *named(
                older=f"lag(newer) {run_window}",
                previous_run_id=f"lag(run_id) {run_window}",
            ),
        )
        .filter("previous_run_id IS NOT NULL")
        .select("id", "run_id", "previous_run_id", *named(**diff_exprs))
        .filter(f"{' + '.join(diff_exprs)} > 0")
    )


def profile_json_keys(pages: DataFrame, credits: DataFrame) -> DataFrame:
    """Count how often each JSON key is populated, null or missing, per run and object type."""
    movies = decode_bodies(pages, "results").selectExpr(
        *PAGE_KEY, "-1 AS pos", "'movie' AS kind", "results_list AS objects"
    )
    people = decode_credits(credits).selectExpr(
        *OCCURRENCE_KEY,
        "stack(2, 'cast', cast_list, 'crew', crew_list) AS (kind, objects)",
    )
    key_columns = named(
        objects="size(objects)",
        present="flatten(transform(objects, obj -> map_keys(obj)))",
        nulls="flatten(transform(objects, obj -> map_keys(map_filter(obj, (k, v) -> v IS NULL))))",
    )
    count_template = "size({0}) - size(array_remove({0}, json_key)) AS {0}"
    key_counts = f"struct(json_key AS json_key, {count_template.format('present')}, {count_template.format('nulls')})"
    # Each list's object count is taken once: from its first key's row, or from a null-key row.
    total_objects = "sum(objects) OVER (PARTITION BY run_id, kind)"
    # Count keys per list before deduplicating responses, so response bodies are never shuffled.
    return (
        movies.unionByName(people)
        .selectExpr(
            *OCCURRENCE_KEY, "kind", "explode(array(array_compact(objects))) AS objects"
        )
        .filter("objects IS NOT NULL")
        .select(*OCCURRENCE_KEY, "kind", *key_columns)
        .select(
            "*",
            *named(
                tallies=f"transform(array_distinct(present), json_key -> {key_counts})"
            ),
        )
        .drop("present", "nulls")
        .distinct()
        .selectExpr("*", "posexplode_outer(tallies) AS (key_no, tally)")
        .groupBy("run_id", "kind", "tally.json_key")
        .agg(
            *named(
                with_value="sum(tally.present - tally.nulls)",
                with_null="sum(tally.nulls)",
                objects="sum(IF(key_no > 0, 0, objects))",
            )
        )
        .select("*", *named(absent=f"{total_objects} - with_value - with_null"))
        .filter("json_key IS NOT NULL")
        .drop("objects")
    )
