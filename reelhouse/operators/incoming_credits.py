"""Apply deliveries of complete cast and crew lists to the credit tables.

Validation and id offsets are computed on narrow rows; members are joined back only for valid lists.
"""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.json import list_size
from reelhouse.functions.text import truncate
from reelhouse.operators.incoming_movies import RECENCY_KEY
from reelhouse.operators.integrity import flag_known_movies
from reelhouse.operators.skew import assign_range_blocks, with_preceding_totals
from reelhouse.schemas import CREDIT_TYPES, CreditType


def _has_invalid_member(credit_type: CreditType) -> str:
    has_null_text = " OR ".join(
        f"member.{field.column} IS NULL" for field in credit_type.text_fields
    )
    return f"exists({credit_type.name}_members, member -> {has_null_text})"


def validate_lists(
    deliveries: DataFrame, movies: DataFrame, allow_null_movie: bool
) -> DataFrame:
    """Return one row per non-empty delivered list, with its rejection ``reason``, if any.

    The result is materialized and range-partitioned by ``arrival_id`` for ``build_credit_rows``.
    """
    list_structs = ", ".join(
        f"struct('{credit_type.name}' AS side, {list_size(f'{credit_type.name}_members')} AS members,"
        f" {_has_invalid_member(credit_type)} AS spoiled)"
        for credit_type in CREDIT_TYPES
    )
    null_movie_reason = "NULL" if allow_null_movie else "'null_movie'"
    rejection_reason = f"""CASE
        WHEN spoiled THEN 'bad_member'
        WHEN movie_id IS NULL THEN {null_movie_reason}
        WHEN NOT known THEN 'unknown_movie'
    END"""
    lists_df = (
        deliveries.selectExpr(
            "arrival_id", "seen_at", "movie_id", f"inline(array({list_structs}))"
        )
        .filter("members > 0")
        .distinct()
    )
    validated_df = flag_known_movies(lists_df, movies).select(
        "*", *named(reason=rejection_reason)
    )
    return assign_range_blocks(validated_df.drop("spoiled", "known"), "arrival_id")


def refused_lists(validated_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rejected lists with their members serialized as JSON."""
    json_options = "map('ignoreNullFields', 'false')"
    when_clauses = " ".join(
        f"WHEN '{credit_type.name}' THEN to_json({credit_type.name}_members, {json_options})"
        for credit_type in CREDIT_TYPES
    )
    return (
        validated_df.filter("reason IS NOT NULL")
        .join(deliveries.drop("seen_at", "movie_id"), "arrival_id")
        .selectExpr(
            "arrival_id",
            "side",
            "movie_id",
            "reason",
            f"CASE side {when_clauses} END AS content",
        )
        .dropDuplicates(["arrival_id", "side"])
    )


def get_accepted_lists(validated_df: DataFrame, credit_type: CreditType) -> DataFrame:
    return validated_df.filter(f"side = '{credit_type.name}' AND reason IS NULL")


def get_replacement_lists(
    validated_df: DataFrame, target_df: DataFrame, credit_type: CreditType
) -> DataFrame:
    """Return each movie's latest accepted list, if newer than any stored ``replacement``."""
    latest_df = (
        get_accepted_lists(validated_df, credit_type)
        .groupBy("side", "movie_id")
        .agg(*named(newest="max(struct(seen_at, arrival_id, members, block))"))
        .select("side", "movie_id", "newest.*")
    )
    last_applied_df = (
        target_df.filter("replacement")
        .groupBy("movie_id")
        .agg(*named(applied=f"max({RECENCY_KEY})"))
    )
    joined_df = latest_df.join(last_applied_df, "movie_id", "left")
    return joined_df.filter(f"applied IS NULL OR {RECENCY_KEY} > applied").drop(
        "applied"
    )


def build_credit_rows(
    lists_df: DataFrame,
    deliveries: DataFrame,
    target_df: DataFrame,
    credit_type: CreditType,
) -> DataFrame:
    """Explode lists into credit rows, assigning sequential ids after the highest stored id."""
    last_id = target_df.selectExpr("coalesce(max(id), 0)").scalar().alias("last_id")
    offsets_df = with_preceding_totals(
        lists_df, ["side"], ["arrival_id"], "block", earlier=("sum", "members")
    )
    members_col = f"{credit_type.name}_members"
    field_exprs = {
        field.column: f"member.{field.column}" for field in credit_type.fields
    }
    field_exprs |= {
        field.column: truncate(field_exprs[field.column], field.limit)
        for field in credit_type.text_fields
    }
    # Member lists are far larger than their file sizes suggest, so they must not be broadcast.
    return (
        deliveries.select("arrival_id", members_col)
        .dropDuplicates(["arrival_id"])
        .hint("merge")
        .join(offsets_df.select("*", last_id), "arrival_id")
        .selectExpr("*", f"posexplode({members_col}) AS (member_no, member)")
        .select(
            *named(id="last_id + earlier + member_no + 1"),
            "movie_id",
            *named(**field_exprs),
            "arrival_id",
            "seen_at",
        )
    )


def count_saved_rows_per_movie(validated_df: DataFrame) -> DataFrame:
    count_exprs = {
        f"{credit_type.name}_rows": f"sum(IF(side = '{credit_type.name}', members, 0))"
        for credit_type in CREDIT_TYPES
    }
    return (
        validated_df.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(*named(**count_exprs))
    )
