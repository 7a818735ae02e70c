"""Remove lines that occur on many different sites, such as cookie notices and licence lines.

Raw line frequency is a poor signal, because a single site can repeat anything, so boilerplate is
identified by the number of distinct sites a line occurs on. Each task builds a HyperLogLog sketch
of the sites per line, and the aggregation merges the sketches, so even a line on every page costs
half a kilobyte per task. Only lines whose estimate is close to the threshold are counted exactly.
"""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, expr, lit, when, xxhash64

from reelhouse.functions import named
from reelhouse.llm.frames import (
    wrap_rows,
    join_lookup,
    with_checkpoint_cleanup,
    checkpoint,
    unwrap_rows,
)
from reelhouse.operators.skew import FIXED_SALTS

SKETCH_BITS = 9
# Trust an estimate only if it is more than six standard errors from the threshold.
SKETCH_ERROR_MARGIN = 6 * 1.04 / sqrt(1 << SKETCH_BITS)

_TEXT_KEY = ["id_hash", "text_hash"]


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Remove from every ``text`` the lines that occur on at least ``min_sites`` distinct sites.

    Requires ``doc_id``, ``text`` and the column named by ``site_col``. Returns all input rows and
    columns, with the cleaned ``text``, the original line count ``n_lines`` and ``n_removed``; these
    overwrite input columns of the same names. Lines are split on line feeds and compared by 64-bit
    hash after trimming whitespace. With ``keep_first``, a line is kept in the lowest-id document
    that contains it, so that a widely syndicated article is not removed entirely.

    Blank lines are always kept. A null text stays null and has zero lines; a text containing only
    boilerplate becomes empty. Null sites do not count towards ``min_sites``, but their documents
    are still cleaned. Ids may be null or duplicated, and duplicate rows are preserved. Texts are
    never truncated. Empty input returns no rows.
    """
    wrapped = wrap_rows(
        documents,
        doc_id=col("doc_id"),
        text=col("text"),
        site=when(col(site_col).isNotNull(), xxhash64(site_col)),
        id_hash=xxhash64("doc_id"),
        text_hash=xxhash64("text"),
    )
    removals = _find_lines_to_remove(wrapped, min_sites, keep_first)
    kept_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    # As a column, the split could be inlined by a later filter, and would then run once per line.
    cleaned_text = rf"transform(array(split(text, '\n')), lines -> array_join({kept_lines}, '\n'))[0]"
    return unwrap_rows(
        wrapped.join(removals, _TEXT_KEY, "left"),
        text=expr(f"IF(removed IS NULL, text, {cleaned_text})"),
        n_lines=expr(r"nvl(array_size(split(text, '\n')), 0)"),
        n_removed=expr("nvl(array_size(removed), 0)"),
    )


@with_checkpoint_cleanup
def _find_lines_to_remove(df: DataFrame, min_sites: int, keep_first: bool) -> DataFrame:
    """Return the ``removed`` line numbers for each text that has lines to remove."""
    boilerplate = _find_boilerplate_lines(checkpoint(_lines(df)), min_sites)
    if keep_first:
        boilerplate = boilerplate.filter("doc_id IS DISTINCT FROM first")
    return boilerplate.groupBy(*_TEXT_KEY).agg(*named(removed="collect_set(number)"))


def _lines(df: DataFrame) -> DataFrame:
    explode_lines = r"posexplode(split(text, '\n')) AS (number, line)"
    return (
        df.selectExpr(*_TEXT_KEY, "doc_id", "site", explode_lines)
        .withColumn("line", btrim("line", lit(" \t\v\f\r")))
        .filter("line <> ''")
        .withColumn("line", xxhash64("line"))
    )


def _find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return all boilerplate line occurrences, with each line's lowest ``doc_id`` as ``first``."""
    margin = 1 + SKETCH_ERROR_MARGIN * min_sites
    salted = lines.select("*", *named(salt=f"pmod(id_hash, {FIXED_SALTS})"))
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {SKETCH_BITS}))"
    estimates = (
        salted.groupBy("line")
        .agg(
            *named(sites=estimate_expr, first="min(doc_id)", salts="collect_set(salt)")
        )
        .filter(f"sites >= {min_sites - margin}")
        .select(
            "line",
            "first",
            *named(near=f"sites < {min_sites + margin}", salt="explode(salts)"),
        )
    )
    candidates = checkpoint(salted.join(estimates, ["line", "salt"]))
    exact_counts = (
        candidates.filter("near")
        .groupBy("line")
        .agg(*named(sites="count(DISTINCT site)"))
    )
    return join_lookup(
        candidates, exact_counts.filter(f"sites < {min_sites}"), "line", "left_anti"
    )
