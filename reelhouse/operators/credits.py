"""Transform credits responses into cast and crew rows.

Responses are keyed by the occurrence they were requested for, never by movie id, because the same
id can return different credits from one request to the next.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from reelhouse.functions import members, named
from reelhouse.functions.json import list_size
from reelhouse.operators.responses import FAILURE_CAUSE, FAILURE_DETAILS, decode_bodies
from reelhouse.schemas import OCCURRENCE_KEY, CREDIT_TYPES, CreditType


def union_credit_tables(tables: Mapping[CreditType, DataFrame]) -> DataFrame:
    """Union cast and crew rows, adding a ``side`` column and filling missing columns with null."""
    labeled_dfs = (
        df.selectExpr(f"'{credit_type.name}' AS side", "*")
        for credit_type, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


def decode_credits(responses: DataFrame) -> DataFrame:
    """Add ``fetch_ok``, ``cast_list`` and ``crew_list``. Rows are not deduplicated."""
    return decode_bodies(responses, *(credit_type.name for credit_type in CREDIT_TYPES))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses on the occurrence key."""
    return responses.dropDuplicates(OCCURRENCE_KEY)


def summarize_credit_responses(responses: DataFrame) -> DataFrame:
    """Derive the columns a load may need from each response. Rows are not deduplicated.

    Each credit type gets its list ``_size``, its credit ``_set`` and that set's ``_digest``, the
    ``_members`` to store and their count ``_rows``, and ``_refused``, the JSON of a list rejected
    for an invalid member. Failed fetches have a ``cause`` and ``failure`` details. Only the columns
    that the caller selects are computed.
    """
    failure_exprs = {
        "cause": FAILURE_CAUSE,
        "failure": f"IF(fetch_ok, NULL, {FAILURE_DETAILS})",
    }
    flag_exprs, summary_exprs = {}, {}
    for credit_type in CREDIT_TYPES:
        list_col = f"{credit_type.name}_list"
        invalid_col = f"{credit_type.name}_spoiled"
        flag_exprs[invalid_col] = members.has_invalid_member(list_col, credit_type)
        summary_exprs |= {
            f"{credit_type.name}_digest": members.identity_digest(
                list_col, credit_type
            ),
            f"{credit_type.name}_set": members.identity_records(list_col, credit_type),
            f"{credit_type.name}_size": list_size(list_col),
            f"{credit_type.name}_rows": f"IF({invalid_col}, 0, {list_size(list_col)})",
            f"{credit_type.name}_members": f"IF({invalid_col}, NULL, {members.to_structs(list_col, credit_type)})",
            f"{credit_type.name}_refused": f"IF({invalid_col}, get_json_object(body, '$.{credit_type.name}'), NULL)",
        }
    return (
        decode_credits(responses)
        .select("*", *named(**flag_exprs))
        .select(
            *OCCURRENCE_KEY, "id", "fetch_ok", *named(**failure_exprs, **summary_exprs)
        )
    )


def get_credit_sizes(responses: DataFrame) -> DataFrame:
    """Return one row per response with ``fetch_ok`` and each list's size and first member name."""
    size_exprs = {
        f"{credit_type.name}_size": list_size(f"{credit_type.name}_list")
        for credit_type in CREDIT_TYPES
    }
    name_exprs = {
        f"first_{credit_type.name}_name": f"get({credit_type.name}_list, 0)['name']"
        for credit_type in CREDIT_TYPES
    }
    decoded_df = decode_credits(responses)
    return deduplicate_responses(
        decoded_df.select(
            *OCCURRENCE_KEY, "id", "fetch_ok", *named(**size_exprs, **name_exprs)
        )
    )


def attach_credit_sizes(occurrences: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join occurrences with a non-null id to their fetch state and credit list sizes."""
    state_expr = "CASE WHEN fetch_ok THEN 'ok' WHEN NOT fetch_ok THEN 'failed' ELSE 'missing' END"
    size_exprs = {
        f"{credit_type.name}_size": f"coalesce({credit_type.name}_size, 0)"
        for credit_type in CREDIT_TYPES
    }
    return (
        occurrences.filter("id IS NOT NULL")
        .join(get_credit_sizes(responses).drop("id"), OCCURRENCE_KEY, "left")
        .select(*OCCURRENCE_KEY, "id", *named(fetch_state=state_expr, **size_exprs))
    )


def explode_members(responses: DataFrame, credit_type: CreditType) -> DataFrame:
    """Return one typed row per member of a credit type, skipping lists with an invalid member."""
    list_col = f"{credit_type.name}_list"
    valid_list_expr = f"IF({members.has_invalid_member(list_col, credit_type)}, NULL, {members.to_structs(list_col, credit_type)})"
    return (
        decode_bodies(responses, credit_type.name)
        .selectExpr(
            *OCCURRENCE_KEY,
            "id",
            f"posexplode({valid_list_expr}) AS (member_no, member)",
        )
        .selectExpr(*OCCURRENCE_KEY, "member_no", "id AS movie_id", "member.*")
        .distinct()
    )


def get_invalid_lists(responses: DataFrame) -> DataFrame:
    """Return one row per list with an invalid member, with its member counts and JSON."""
    validation_structs = ", ".join(
        f"struct('{credit_type.name}' AS side, {members.flag_invalid_members(f'{credit_type.name}_list', credit_type)} AS bad)"
        for credit_type in CREDIT_TYPES
    )
    detail_cols = named(
        movie_id="id",
        members=list_size("bad"),
        bad_members=list_size("array_remove(bad, false)"),
        first_bad="int(array_position(bad, true) - 1)",
        content="get_json_object(body, concat('$.', side))",
    )
    return (
        decode_credits(responses)
        .selectExpr(
            *OCCURRENCE_KEY, "id", "body", f"inline(array({validation_structs}))"
        )
        .filter("array_contains(bad, true)")
        .select(*OCCURRENCE_KEY, "side", *detail_cols)
        .dropDuplicates([*OCCURRENCE_KEY, "side"])
    )
