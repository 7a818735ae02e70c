"""Classify repeated occurrences of a movie id.

The first occurrence of an id in a run is its *base*. A later one is a *duplicate* if it has the
same cast and the same crew as the base, and a *variant* otherwise. Repeats are compared with the
base only, never with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.json import to_integer
from reelhouse.operators.credits import (
    summarize_credit_responses,
    deduplicate_responses,
)
from reelhouse.operators.feed import validate_entries
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.schemas import OCCURRENCE_KEY, CREDIT_TYPES
from reelhouse.scratch import materialize, materialize_measured
from reelhouse.session import run_concurrently

_COMPARISON_COLUMNS = ("fetch_ok", "cast_digest", "crew_digest")


@dataclass(frozen=True)
class ParsedPulls:
    """Feed pages and credits responses, parsed once and materialized for downstream steps.

    ``entries`` comes from ``validate_entries`` and ``answers`` from ``summarize_credit_responses``.
    Both contain the columns needed to compare repeats, plus any extra columns requested.
    """

    entries: DataFrame
    by_id: SkewAwareGrouping
    answers: DataFrame

    @classmethod
    def parse(
        cls,
        pages: DataFrame,
        credits: DataFrame,
        entry_columns: Sequence[str] = (),
        answer_columns: Sequence[str] = (),
    ) -> ParsedPulls:
        """Parse every credits response map-side to avoid shuffling its body."""
        parse_tasks = {
            "entries": lambda: _parse_entries(pages, entry_columns),
            "answers": lambda: _parse_responses(credits, answer_columns),
        }
        results = run_concurrently(pages.sparkSession, parse_tasks)
        return cls(*results["entries"], results["answers"])

    @classmethod
    def parse_repeats(
        cls,
        pages: DataFrame,
        credits: DataFrame,
        entry_columns: Sequence[str] = (),
        answer_columns: Sequence[str] = (),
    ) -> ParsedPulls:
        """Parse only the responses for repeated ids, since no others affect classification.

        Most ids occur once, and shuffling a body is much cheaper than parsing it.
        """
        entries, by_id = _parse_entries(pages, entry_columns)
        counts_df = by_id.with_totals(
            entries.filter("id IS NOT NULL"), times="count(*)"
        )
        repeat_responses = credits.join(
            counts_df.filter("times > 1"), OCCURRENCE_KEY, "left_semi"
        )
        return cls(entries, by_id, _parse_responses(repeat_responses, answer_columns))

    def answer_columns(self, *columns: str) -> DataFrame:
        """Select response columns and deduplicate. A join to occurrences reuses the shuffle."""
        return deduplicate_responses(self.answers.select(*OCCURRENCE_KEY, *columns))


def _parse_entries(
    pages: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, SkewAwareGrouping]:
    entries = materialize(
        validate_entries(pages).select(*OCCURRENCE_KEY, "seq", "id", *columns)
    )
    return entries, SkewAwareGrouping.of(entries, "run_id", "id")


def _parse_responses(credits: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(
        summarize_credit_responses(credits).select(
            *OCCURRENCE_KEY, *_COMPARISON_COLUMNS, *columns
        )
    )


def classify(parsed: ParsedPulls, answer_columns: Sequence[str] = ()) -> DataFrame:
    """Return each occurrence with a non-null id, with its ``verdict`` and ``answer_columns``.

    Also adds ``base_seq``, ``cast_equal``, ``crew_equal``, and ``both_fetched``, which is false if
    the response for a repeat or its base is missing or failed. Those are treated as empty credits.
    """
    occurrences = parsed.entries.filter("id IS NOT NULL")
    responses = parsed.answer_columns(
        *dict.fromkeys([*_COMPARISON_COLUMNS, *answer_columns])
    )
    joined_df = occurrences.join(responses, OCCURRENCE_KEY, "left")
    with_base_df = parsed.by_id.with_totals(
        parsed.by_id.reusable(joined_df),
        base=f"min(struct(seq, {', '.join(_COMPARISON_COLUMNS)}))",
    )
    match_cols = named(
        base_seq="base.seq",
        both_fetched="(fetch_ok AND base.fetch_ok) IS TRUE",
        cast_equal="cast_digest <=> base.cast_digest",
        crew_equal="crew_digest <=> base.crew_digest",
    )
    classification_expr = """CASE
        WHEN seq = base_seq THEN 'base'
        WHEN cast_equal AND crew_equal THEN 'duplicate'
        ELSE 'variant'
    END"""
    compared_df = with_base_df.select(
        *occurrences.columns, *answer_columns, *match_cols
    )
    return compared_df.select("*", *named(verdict=classification_expr))


@dataclass(frozen=True)
class ClassifiedOccurrences:
    """The materialized output of ``classify`` (``rows``) and its variant count (``variants``)."""

    rows: DataFrame
    by_id: SkewAwareGrouping
    variants: int

    @classmethod
    def of(
        cls, parsed: ParsedPulls, answer_columns: Sequence[str] = ()
    ) -> ClassifiedOccurrences:
        classified_df = classify(parsed, answer_columns)
        materialized_df, metrics = materialize_measured(
            classified_df, variants="count_if(verdict = 'variant')"
        )
        return cls(materialized_df, parsed.by_id, **metrics)


def count_classifications(classified_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Count occurrences by ``verdict`` and variants by cause for each ``run_id`` in ``runs``."""
    credits_changed = "verdict = 'variant' AND both_fetched"
    count_cols = named(
        bases="count_if(verdict = 'base')",
        duplicates="count_if(verdict = 'duplicate')",
        variants="count_if(verdict = 'variant')",
        from_failed_fetch="count_if(verdict = 'variant' AND NOT both_fetched)",
        cast_changed=f"count_if({credits_changed} AND crew_equal)",
        crew_changed=f"count_if({credits_changed} AND cast_equal)",
        both_changed=f"count_if({credits_changed} AND NOT cast_equal AND NOT crew_equal)",
    )
    return runs.join(
        classified_df.groupBy("run_id").agg(*count_cols), "run_id", "left"
    ).fillna(0)


def diff_variant_credits(pages: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the credits added or removed in each variant relative to its base."""
    parsed = ParsedPulls.parse_repeats(
        pages, credits, answer_columns=["cast_set", "crew_set"]
    )
    credit_sets = parsed.answer_columns("cast_set", "crew_set").select(
        *OCCURRENCE_KEY, *named(own="struct(cast_set, crew_set)")
    )
    variants_and_bases = materialize(
        classify(parsed)
        .join(credit_sets, OCCURRENCE_KEY, "left")
        .filter("verdict = 'variant' OR verdict = 'base' AND own IS NOT NULL")
    )
    bases = variants_and_bases.filter("verdict = 'base'").selectExpr(
        "run_id", "id", "own AS base"
    )

    diff_exprs = ", ".join(
        f"'{credit_type.name}', '{change}',"
        f" array_except({left_col}.{credit_type.name}_set, coalesce({right_col}.{credit_type.name}_set, array()))"
        for credit_type in CREDIT_TYPES
        for change, left_col, right_col in (
            ("added", "own", "base"),
            ("removed", "base", "own"),
        )
    )
    fields_expr = "json_tuple(record, 'cast_id', 'department', 'job', 'name')"
    label_cols = (*OCCURRENCE_KEY, "id", "side", "change")
    return (
        parsed.by_id.join(
            variants_and_bases.filter("verdict = 'variant'"), bases, "left"
        )
        .selectExpr(
            *OCCURRENCE_KEY, "id", f"stack(4, {diff_exprs}) AS (side, change, found)"
        )
        .selectExpr(*label_cols, "explode(found) AS record")
        .selectExpr(*label_cols, f"{fields_expr} AS (number, department, job, name)")
        .selectExpr(
            *label_cols,
            f"{to_integer('number')} AS cast_id",
            "department",
            "job",
            "name",
        )
    )
