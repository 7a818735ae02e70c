"""Decode raw response bodies and classify failed requests."""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.json import decode_document
from reelhouse.schemas import OCCURRENCE_KEY

FAILURE_CAUSE = (
    "CASE WHEN status <> 200 THEN 'bad_status' WHEN NOT fetch_ok THEN 'exception' END"
)
"""SQL expression for the failure cause of a decoded response, or null on success."""

FAILURE_DETAILS = "to_json(struct(status, error, body))"


def decode_bodies(responses: DataFrame, *array_fields: str) -> DataFrame:
    """Add ``fetch_ok`` and one ``<name>_list`` column for each named array in the body.

    A fetch is successful if its status is 200 and its entire body is a JSON object. A list is null
    if the fetch failed or the body has no such array. Rows are not deduplicated.
    """
    document_expr = decode_document("IF(status = 200, body, NULL)", array_fields)
    list_exprs = {f"{name}_list": f"document.`{name}`" for name in array_fields}
    return responses.select("*", *named(document=document_expr)).select(
        *responses.columns, *named(fetch_ok="document IS NOT NULL", **list_exprs)
    )


def _extract_failures(
    decoded_df: DataFrame, source: str, pos_expr: str, cause_expr: str
) -> DataFrame:
    labeled_df = decoded_df.selectExpr(
        f"'{source}' AS source",
        "run_id",
        "page",
        f"{pos_expr} AS pos",
        "status",
        "error",
        f"{cause_expr} AS cause",
        "body",
    )
    return labeled_df.filter("cause IS NOT NULL").dropDuplicates(OCCURRENCE_KEY)


def get_failed_page_requests(pages: DataFrame) -> DataFrame:
    """Return page requests with an exception, a bad status or body, or no ``results`` key."""
    no_results_expr = (
        "IF(array_contains(json_object_keys(body), 'results'), NULL, 'no_results')"
    )
    return _extract_failures(
        decode_bodies(pages),
        "page",
        "-1",
        f"coalesce({FAILURE_CAUSE}, {no_results_expr})",
    )


def get_failed_credit_requests(credits: DataFrame) -> DataFrame:
    """Return credits requests with an exception or a bad status or body."""
    return _extract_failures(decode_bodies(credits), "credits", "pos", FAILURE_CAUSE)
