"""Streaming jobs over raw responses, for monitoring a pull while it is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from reelhouse.functions import named
from reelhouse.operators.credits import (
    summarize_credit_responses,
    deduplicate_responses,
)
from reelhouse.operators.feed import explode_pages
from reelhouse.operators.responses import decode_bodies
from reelhouse.schemas import OCCURRENCE_KEY
from reelhouse.sources.store import TableFiles, Snapshot
from reelhouse.streaming.base import KeyedTable, StreamJob, stage_append


class FetchHealth(StreamJob):
    """Counts requests, failures and rate limiting per source in five-minute tumbling windows."""

    name = "fetch_health"
    windows = KeyedTable(
        "fetch_health",
        key=("source", "window_start"),
        schema="source string, window_start timestamp_ntz, requests bigint, exceptions bigint,"
        " bad_statuses bigint, rate_limited bigint, failure_rate double",
    )

    def schemas(self) -> dict[str, str]:
        return {self.windows.name: self.windows.schema}

    def changes(self) -> DataFrame:
        common_cols = ("run_id", "page", "status", "fetched_at")
        pages_df = self.read_stream("page_responses")
        credits_df = self.read_stream("credit_responses")
        count_exprs = {
            "requests": "count(*)",
            "exceptions": "count_if(status IS NULL)",
            "bad_statuses": "count_if(status <> 200)",
            "rate_limited": "count_if(status = 429)",
        }
        return (
            pages_df.selectExpr("'page' AS source", "-1 AS pos", *common_cols)
            .unionByName(
                credits_df.selectExpr("'credits' AS source", "pos", *common_cols)
            )
            .dropDuplicates(["source", *OCCURRENCE_KEY])
            .groupBy("source", window("fetched_at", "5 minutes"))
            .agg(*named(**count_exprs))
            .selectExpr(
                "source",
                "window.start AS window_start",
                *count_exprs,
                "(exceptions + bad_statuses) / requests AS failure_rate",
            )
        )

    def apply(self, batch_df: DataFrame, version: Snapshot) -> dict[str, TableFiles]:
        return self.windows.updated(version, batch_df)

    def result(self) -> DataFrame:
        return self.windows.read(self.store.current())


class CreditMatcher(StreamJob):
    """Joins each movie occurrence to its credits response, regardless of arrival order."""

    name = "credit_matches"
    output_mode = "append"

    def schemas(self) -> dict[str, str]:
        return {
            self.name: "run_id bigint, page bigint, pos int, id bigint, fetch_ok boolean,"
            " wait_micros bigint"
        }

    def changes(self) -> DataFrame:
        occurrences_df = (
            explode_pages(self.read_stream("page_responses"))
            .filter("id IS NOT NULL")
            .selectExpr(*OCCURRENCE_KEY, "id", "fetched_at AS listed_at")
        )
        credits_df = decode_bodies(self.read_stream("credit_responses")).select(
            *OCCURRENCE_KEY, "fetch_ok", "fetched_at"
        )
        wait_expr = "bigint(CAST(fetched_at - listed_at AS decimal(24, 6)) * 1000000) AS wait_micros"
        matched_df = deduplicate_responses(occurrences_df).join(
            deduplicate_responses(credits_df), OCCURRENCE_KEY
        )
        return matched_df.selectExpr(*OCCURRENCE_KEY, "id", "fetch_ok", wait_expr)

    def apply(self, batch_df: DataFrame, version: Snapshot) -> dict[str, TableFiles]:
        return stage_append(version, self.name, batch_df)

    def result(self) -> DataFrame:
        return self.store.current().table(self.name)


class RepeatCounter(StreamJob):
    """Counts duplicates and variants per run and movie, updating them as late responses arrive.

    Responses are counted per distinct credit set. If a late response becomes the base (the earliest
    occurrence), the duplicate count is simply taken from that response's set, so no state entry has
    to hold all of a movie's responses.
    """

    name = "repeat_counts"
    credit_sets = KeyedTable(
        "credit_set_counts",
        key=("run_id", "id", "cast_digest", "crew_digest"),
        schema="run_id bigint, id bigint, cast_digest binary, crew_digest binary, page bigint,"
        " pos int, responses bigint",
    )
    counts = KeyedTable(
        "repeat_counts",
        key=("run_id", "id"),
        schema="run_id bigint, id bigint, base_page bigint, base_pos int, duplicates bigint,"
        " variants bigint",
    )

    def schemas(self) -> dict[str, str]:
        return {table.name: table.schema for table in (self.credit_sets, self.counts)}

    def changes(self) -> DataFrame:
        summaries_df = summarize_credit_responses(
            self.read_stream("credit_responses").filter("id IS NOT NULL")
        )
        digests_df = summaries_df.select(
            *OCCURRENCE_KEY, "id", "cast_digest", "crew_digest"
        )
        return (
            deduplicate_responses(digests_df)
            .groupBy(*self.credit_sets.key)
            .agg(
                *named(
                    page="min(page)",
                    pos="min_by(pos, (page, pos))",
                    responses="count(*)",
                )
            )
        )

    def apply(self, batch_df: DataFrame, version: Snapshot) -> dict[str, TableFiles]:
        staged = self.credit_sets.stage(version, batch_df)
        updated_counts_df = (
            self.credit_sets.touched_groups(version, staged, *self.counts.key)
            .groupBy(*self.counts.key)
            .agg(
                *named(base="min(struct(page, pos, responses))", total="sum(responses)")
            )
            .selectExpr(
                *self.counts.key,
                "base.page AS base_page",
                "base.pos AS base_pos",
                "base.responses - 1 AS duplicates",
                "total - base.responses AS variants",
            )
        )
        return {
            self.credit_sets.name: self.credit_sets.files_with(version, staged),
            **self.counts.updated(version, updated_counts_df),
        }

    def result(self) -> DataFrame:
        return self.counts.read(self.store.current())
