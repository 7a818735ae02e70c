"""Data quality checks and column profiling for the catalog."""

from functools import reduce

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.movies import RELEASE_DATE
from reelhouse.functions.text import is_blank, is_not_blank
from reelhouse.operators.integrity import check_foreign_key
from reelhouse.schemas import CREDIT_TYPES, CreditType
from reelhouse.sources.tables import Catalog

MOVIE_RULES = {
    "blank_title": is_blank("title"),
    "blank_date": is_blank("release_date"),
    "bad_date": f"{is_not_blank('release_date')} AND {RELEASE_DATE} IS NULL",
    "bad_measure": "(popularity >= 0 AND vote_average >= 0 AND vote_count >= 0) IS NOT TRUE",
    "rating_above_10": "vote_average > 10",
}

_PROFILED_TYPES = ("string", "bigint", "double")


def count_rule_violations(catalog: Catalog) -> DataFrame:
    """Return one row per table and rule, with the number of rows that violate the rule."""
    credit_violations = [
        _count_credit_violations(catalog, credit_type) for credit_type in CREDIT_TYPES
    ]
    return reduce(
        DataFrame.unionByName,
        credit_violations,
        _count_movie_violations(catalog.movies),
    )


def _count_movie_violations(movies: DataFrame) -> DataFrame:
    count_exprs = {
        rule: f"count_if({condition})" for rule, condition in MOVIE_RULES.items()
    }
    per_title_date = movies.groupBy("title", "release_date").agg(
        *named(**count_exprs, repeated_title_date="count(*) - 1")
    )
    return _sum_and_unpivot(per_title_date.drop("title", "release_date"), "movies")


def _count_credit_violations(catalog: Catalog, credit_type: CreditType) -> DataFrame:
    per_movie = (
        catalog.credits(credit_type)
        .groupBy("movie_id", *credit_type.columns)
        .agg(*named(copies="count(*)"))
        .groupBy("movie_id")
        .agg(
            *named(
                credits="sum(copies)",
                blank_name=f"sum(IF({is_blank('name')}, copies, 0))",
                repeated_credit="sum(copies - 1)",
            )
        )
    )
    violation_counts = check_foreign_key(per_movie, catalog.movies).selectExpr(
        "blank_name", "repeated_credit", "IF(accepted, 0, credits) AS orphan_credit"
    )
    return _sum_and_unpivot(violation_counts, credit_type.table)


def _sum_and_unpivot(counts: DataFrame, table_name: str) -> DataFrame:
    """Sum each rule's column and unpivot the totals into one row per rule."""
    rule_structs = ", ".join(
        f"struct('{table_name}' AS table_name, '{rule}' AS rule, coalesce(sum({rule}), 0) AS violations)"
        for rule in counts.columns
    )
    return counts.agg(*named(rules=f"array({rule_structs})")).selectExpr(
        "inline(rules)"
    )


def profile_columns(catalog: Catalog) -> DataFrame:
    """Profile each column: null, exact distinct, top-value and blank counts, and max length."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, df) for name, df in catalog.tables().items()),
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_stack_row(column: str, dtype: str) -> str:
        typed_values = (
            f"{sql_type}({column if sql_type == dtype else 'NULL'})"
            for sql_type in _PROFILED_TYPES
        )
        return f"'{column}', {', '.join(typed_values)}"

    stack_args = ", ".join(
        build_stack_row(column, dtype) for column, dtype in df.dtypes
    )
    # An all-null row with zero weight keeps every column in the result when the table is empty.
    placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr("0L AS weight")
    has_value = "(text IS NOT NULL OR whole IS NOT NULL OR fraction IS NOT NULL)"
    string_columns = ", ".join(
        f"'{column}'" for column, dtype in df.dtypes if dtype == "string"
    )
    return (
        df.selectExpr("*", "1L AS weight")
        .unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "weight",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, whole, fraction)",
        )
        .groupBy("column_name", "text", "whole", "fraction")
        .agg(*named(weight="sum(weight)"))
        .groupBy(*named(table_name=f"'{table_name}'"), "column_name")
        .agg(
            *named(
                row_count="sum(weight)",
                null_count=f"sum(IF({has_value}, 0, weight))",
                distinct_count=f"count_if({has_value})",
                top_count=f"max(IF({has_value}, weight, 0))",
                blank_count=f"IF(column_name IN ({string_columns}),"
                " sum(IF(trim(text) = '', weight, 0)), NULL)",
                max_chars="bigint(max(length(text)))",
            )
        )
    )
