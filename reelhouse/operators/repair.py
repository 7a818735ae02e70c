"""Backfill failed and missing credits from successful responses for the same movie.

A failed fetch is treated as empty credits, which misclassifies a repeat as a variant or leaves a
base without cast and crew. The same movie has usually been requested before, so the occurrence can
reuse the response of a *donor*: the first successful occurrence of its id in the latest run that
has one, up to and including its own run.
"""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.operators.credits import deduplicate_responses
from reelhouse.operators.repeats import ParsedPulls, classify
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.schemas import OCCURRENCE_KEY
from reelhouse.scratch import materialize

_DONOR_KEY = [f"donor_{column}" for column in OCCURRENCE_KEY]
_SIZE_COLUMNS = ["cast_size", "crew_size"]


def plan_repairs(pages: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each occurrence's ``action`` and donor, with post-repair list sizes and ``verdict``.

    The action is 'kept' for a successful fetch, which is its own donor, and otherwise 'repaired' or
    'unrepaired'.
    """
    parsed = ParsedPulls.parse(pages, credits, answer_columns=_SIZE_COLUMNS)
    backfill_cols = [*_SIZE_COLUMNS, "cast_digest", "crew_digest"]
    donor_key_exprs = [
        f"{key_col} AS {donor_col}"
        for key_col, donor_col in zip(OCCURRENCE_KEY, _DONOR_KEY)
    ]
    occurrences = materialize(
        parsed.entries.filter("id IS NOT NULL")
        .join(parsed.answer_columns("fetch_ok", *backfill_cols), OCCURRENCE_KEY, "left")
        .select(
            "*",
            *named(
                own=f"IF(fetch_ok, struct({', '.join(donor_key_exprs + backfill_cols)}), NULL)"
            ),
        )
        .select(*OCCURRENCE_KEY, "id", "own")
    )
    # Aggregate first so the window gets one row per id and run, however often the id occurs.
    latest_donor_expr = "last(first_good, true) OVER (PARTITION BY id ORDER BY run_id)"
    donors_df = (
        occurrences.groupBy("run_id", "id")
        .agg(*named(first_good="min(own)"))
        .selectExpr("run_id", "id", f"{latest_donor_expr} AS offer")
    )
    action_expr = """CASE
        WHEN own IS NOT NULL THEN 'kept'
        WHEN offer IS NOT NULL THEN 'repaired'
        ELSE 'unrepaired'
    END"""
    repaired_df = (
        parsed.by_id.join(occurrences, parsed.by_id.reusable(donors_df))
        .select(
            *OCCURRENCE_KEY, *named(action=action_expr, donor="coalesce(own, offer)")
        )
        .selectExpr(
            *OCCURRENCE_KEY, "action", "donor IS NOT NULL AS fetch_ok", "donor.*"
        )
    )
    plan_cols = ["action", *_DONOR_KEY, *_SIZE_COLUMNS]
    classified_df = classify(
        ParsedPulls(parsed.entries, parsed.by_id, repaired_df), plan_cols
    )
    return classified_df.select(*OCCURRENCE_KEY, "id", *plan_cols, "verdict").fillna(
        0, _SIZE_COLUMNS
    )


def apply_repairs(plan: DataFrame, credits: DataFrame) -> DataFrame:
    """Build a response table from a materialized plan, using each occurrence's donor response."""
    requests_df = plan.filter("action <> 'unrepaired'").select(
        *OCCURRENCE_KEY, "id", *_DONOR_KEY
    )
    responses = deduplicate_responses(credits.filter("status = 200").drop("id"))
    donors_df = responses.withColumnsRenamed(dict(zip(OCCURRENCE_KEY, _DONOR_KEY)))
    return (
        SkewAwareGrouping.of(requests_df, *_DONOR_KEY)
        .join(requests_df, donors_df)
        .select(*credits.columns)
    )
