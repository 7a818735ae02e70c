"""JSON Lines archive of raw responses, partitioned by source and run, for replaying pulls."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions import named
from reelhouse.schemas import SCHEMAS
from reelhouse.scratch import materialize, scratch_scope
from reelhouse.sources.store import TableStore, Snapshot
from reelhouse.sources.tables import LandingZone

# Spark's default format would drop the microseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# ``number`` distinguishes identical corrupt lines. Spark only validates the columns that a query
# references, so ``id`` and ``error`` are included even though no aggregate uses them.
_CORRUPT_LINE_EXPR = """IF(torn IS NULL, NULL, struct(
    _metadata.file_path AS file, torn AS text, monotonically_increasing_id() AS number, id, error
))"""


@dataclass(frozen=True)
class ResponseArchive:
    """The folders ``source=page/run_id=N`` and ``source=credits/run_id=N`` under a location."""

    spark: SparkSession
    location: str

    def add(self, landing: LandingZone) -> None:
        """Append all responses from the landing zone, including duplicates."""
        pages_df = landing.table("page_responses")
        credits_df = landing.table("credit_responses")
        responses_df = credits_df.selectExpr("'credits' AS source", "*").unionByName(
            pages_df.selectExpr("'page' AS source", "*"), allowMissingColumns=True
        )
        (
            responses_df.write.mode("append")
            .partitionBy("source", "run_id")
            .options(ignoreNullFields=False, timestampNTZFormat=_TIME_FORMAT)
            .json(self.location)
        )

    def pages(self) -> DataFrame:
        """Return page responses in the landing schema, skipping corrupt lines."""
        return self._readable("page").drop("pos", "id")

    def credits(self) -> DataFrame:
        """Return credits responses in the landing schema, skipping corrupt lines."""
        return self._readable("credits")

    def audit(self, store: TableStore) -> Snapshot:
        """Scan once and publish ``inventory`` and ``torn_lines`` (corrupt text and its file)."""
        audit_cols = named(
            torn_line=_CORRUPT_LINE_EXPR,
            no_status="status IS NULL",
            chars="bigint(length(body))",
        )
        with scratch_scope(self.spark):
            summary_df = materialize(
                _summarize_archive(self._lines().select("*", *audit_cols))
            )
            corrupt_df = summary_df.filter("NOT whole_folder").select(
                "source", "run_id", "file", "text"
            )
            inventory_df = summary_df.filter("whole_folder").drop(
                "whole_folder", "file", "text", "number"
            )
            return store.replace({"torn_lines": corrupt_df, "inventory": inventory_df})

    def _lines(self) -> DataFrame:
        schema = f"{SCHEMAS['credit_responses']}, source string, torn string"
        options = {
            "timestampNTZFormat": _TIME_FORMAT,
            "columnNameOfCorruptRecord": "torn",
        }
        return self.spark.read.schema(schema).options(**options).json(self.location)

    def _readable(self, source: str) -> DataFrame:
        valid_df = self._lines().filter(f"source = '{source}' AND torn IS NULL")
        return valid_df.selectExpr("run_id", "* EXCEPT (run_id, source, torn)")


def _summarize_archive(lines_df: DataFrame) -> DataFrame:
    """Aggregate valid and corrupt line counts and distinct-response statistics per partition.

    Partition summaries have ``whole_folder`` set to true. Each corrupt line (``torn_line``) also
    gets its own row, so that the input is scanned only once.
    """
    response_cols = ("page", "pos", "fetched_at", "no_status", "chars")
    corrupt_line_keys = named(
        file="IF(whole_folder, '', torn_line.file)",
        text="IF(whole_folder, '', torn_line.text)",
        number="IF(whole_folder, 0, torn_line.number)",
    )
    return (
        lines_df.groupBy("source", "run_id", *response_cols, "torn_line")
        .agg(*named(copies="count(*)", good="torn_line IS NULL"))
        .select(
            "*",
            *named(whole_folder="explode(IF(good, array(true), array(true, false)))"),
        )
        .groupBy("source", "run_id", "whole_folder", *corrupt_line_keys)
        .agg(
            *named(
                good_lines="sum(IF(good, copies, 0))",
                torn_lines="sum(IF(good, 0, copies))",
                responses="count_if(good)",
                null_statuses="count_if(good AND no_status)",
                null_bodies="count_if(good AND chars IS NULL)",
                body_chars="coalesce(sum(chars) FILTER (WHERE good), 0)",
                last_fetched_at="max(fetched_at) FILTER (WHERE good)",
            )
        )
    )
