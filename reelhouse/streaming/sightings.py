"""Streaming jobs over decoded movie records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from reelhouse.functions import named
from reelhouse.functions.movies import VALID_POPULARITY
from reelhouse.operators.incoming_movies import (
    LINEAGE_SCHEMA,
    RECENCY_KEY,
    REJECTION_REASON,
    get_rejected_records,
    upserted_movies,
)
from reelhouse.operators.skew import top_k_per_group
from reelhouse.schemas import CATALOG_TABLES, MOVIE_ATTRIBUTES, SCHEMAS
from reelhouse.scratch import materialize
from reelhouse.sources.store import StagedTable, TableFiles, Snapshot
from reelhouse.sources.tables import open_table
from reelhouse.streaming.base import KeyedTable, StreamJob, stage_append

TRENDING_WINDOW = "24 hours"
TRENDING_SLIDE = "6 hours"
TRENDING_PLACES = 10
SESSION_GAP = "INTERVAL 48 HOURS"


class MovieUpserter(StreamJob):
    """Upserts the latest record per movie into ``movies``; older records never replace newer ones.

    A store without movies is seeded from the source table. Each micro-batch rewrites the table so
    that catalog readers see only current rows; choose the trigger interval with that cost in mind.
    """

    name = "live_movies"

    def schemas(self) -> dict[str, str]:
        catalog_schemas = {name: SCHEMAS[name] for name in CATALOG_TABLES}
        return {
            **catalog_schemas,
            "refused_movies": f"{SCHEMAS['incoming_movies']}, reason string",
        }

    def prepare(self) -> None:
        super().prepare()
        if not self.store.current().tables["movies"].folders:
            self.store.replace(
                {"movies": open_table(self.store.spark, self.source, "movies")}
            )

    def changes(self) -> DataFrame:
        # Give each rejected record its own group so that it passes through aggregation unchanged.
        rejected_key = f"IF({REJECTION_REASON} IS NULL, NULL, arrival_id)"
        record = f"struct(arrival_id, seen_at, id, {', '.join(MOVIE_ATTRIBUTES)})"
        return (
            self.read_stream("incoming_movies")
            .dropDuplicates(["arrival_id"])
            .groupBy("id", *named(apart=rejected_key))
            .agg(*named(newest=f"max_by({record}, {RECENCY_KEY})", records="count(*)"))
            .select("newest.*", "records")
        )

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, TableFiles]:
        latest_df = materialize(batch_df)
        existing_df = snapshot.table("movies", f"{LINEAGE_SCHEMA}, records bigint")
        merged_df = upserted_movies(existing_df, latest_df, counters=["records"]).drop(
            "action"
        )
        return {
            "movies": self.store.stage("movies", merged_df),
            **stage_append(
                snapshot,
                "refused_movies",
                get_rejected_records(latest_df.drop("records")),
            ),
        }

    def result(self) -> DataFrame:
        movies_df = self.store.current().table(
            "movies", "arrival_id bigint, records bigint"
        )
        return movies_df.fillna(0, "records")


class TrendingMovies(StreamJob):
    """Ranks the top ten movies by popularity gain in each sliding window.

    A record belongs to several windows but only one *slice*, the interval between consecutive
    window starts. The stream pre-aggregates by slice and explodes into windows after the shuffles.
    """

    name = "trending_movies"
    slices = KeyedTable(
        "popularity_slices",
        key=("slice_start", "id"),
        schema="slice_start timestamp_ntz, id bigint, opening double, closing double,"
        " sightings bigint",
    )
    gains = KeyedTable(
        "popularity_gains",
        key=("window_start", "id"),
        schema="window_start timestamp_ntz, id bigint, gain double, sightings bigint",
    )

    def schemas(self) -> dict[str, str]:
        return {
            self.slices.name: self.slices.schema,
            self.gains.name: self.gains.schema,
            self.name: "window_start timestamp_ntz, place int, id bigint, gain double,"
            " sightings bigint",
        }

    def changes(self) -> DataFrame:
        observation = "struct(seen_at, arrival_id, popularity)"
        return (
            self.read_stream("incoming_movies")
            .filter("id IS NOT NULL AND popularity >= 0")
            .select("arrival_id", "seen_at", "id", "popularity")
            .dropDuplicates(["arrival_id"])
            .withColumn("slice_start", window("seen_at", TRENDING_SLIDE).start)
            .groupBy("slice_start", "id")
            .agg(
                *named(
                    opening=f"min({observation}).popularity",
                    closing=f"max({observation}).popularity",
                    sightings="count(*)",
                )
            )
        )

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, TableFiles]:
        """Fully re-rank each affected window, since a late record can also lower a gain."""
        staged_slices = self.slices.stage(snapshot, batch_df)
        staged_gains = self.gains.stage(
            snapshot, self._changed_gains(snapshot, staged_slices)
        )
        gains_df = self.gains.touched_groups(
            snapshot, staged_gains, "window_start"
        ).filter("gain > 0")
        reranked_df = top_k_per_group(
            gains_df, ["window_start"], "gain DESC, id", TRENDING_PLACES
        )
        affected_df = self.store.read(staged_gains).select("window_start").distinct()
        unchanged_df = snapshot.table(self.name).join(
            affected_df, "window_start", "left_anti"
        )
        return {
            self.slices.name: self.slices.files_with(snapshot, staged_slices),
            self.gains.name: self.gains.files_with(snapshot, staged_gains),
            self.name: self.store.stage(
                self.name, unchanged_df.unionByName(reranked_df)
            ),
        }

    def result(self) -> DataFrame:
        return self.store.current().table(self.name)

    def _changed_gains(
        self, snapshot: Snapshot, staged_slices: StagedTable
    ) -> DataFrame:
        """Recompute each movie's gain for the windows in which one of its slices changed."""
        # Unlike a sliding ``F.window``, ``explode`` preserves the partitioning by movie.
        first_start = (
            f"slice_start - INTERVAL {TRENDING_WINDOW} + INTERVAL {TRENDING_SLIDE}"
        )
        window_starts = (
            f"explode(sequence({first_start}, slice_start, INTERVAL {TRENDING_SLIDE}))"
        )
        gain = "max_by(closing, slice_start) - min_by(opening, slice_start)"
        return (
            self._slices_around(snapshot, staged_slices)
            .select("*", *named(window_start=window_starts))
            .groupBy("window_start", "id")
            .agg(
                *named(gain=gain, sightings="sum(sightings)", revision="max(revision)")
            )
            .filter(f"revision > {snapshot.number}")
            .drop("revision")
        )

    def _slices_around(
        self, snapshot: Snapshot, staged_slices: StagedTable
    ) -> DataFrame:
        """Return the changed slices and those sharing a window with them, partitioned by movie.

        The time range bounds the slices per movie, even for hot keys. Each slice later explodes
        into several rows, so the session's shuffle partition count is passed explicitly to stop
        AQE from coalescing partitions based on their current size.
        """
        num_partitions = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
        changed_df = self.store.read(staged_slices)
        if not snapshot.tables[self.slices.name].folders:
            return changed_df.repartition(num_partitions, "id")

        start = col("slice_start")
        duration = expr(f"INTERVAL {TRENDING_WINDOW}")
        revisions_df = snapshot.table(
            self.slices.name, extra="revision bigint"
        ).unionByName(changed_df)
        recent_df = revisions_df.filter(
            start > changed_df.agg(F.min(start) - duration).scalar()
        )
        keys_df = changed_df.selectExpr(
            "id AS changed_id", "slice_start AS changed_start"
        )
        shares_window = (col("id") == keys_df.changed_id) & (
            F.abs(start - keys_df.changed_start) < duration
        )
        neighbors_df = recent_df.join(keys_df, shares_window, "left_semi").repartition(
            num_partitions, "id"
        )
        return top_k_per_group(neighbors_df, self.slices.key, "revision DESC", 1)


class PresenceSessions(StreamJob):
    """Sessionizes each movie's observations, starting a new session after a gap of over 48 hours.

    Without a watermark, session windows only support complete output mode. Instead, each batch is
    aggregated to one interval per movie and day, then merged into that movie's stored sessions.
    """

    name = "presence_spells"
    output_mode = "append"
    spells = KeyedTable(
        "presence_spells",
        key=("id",),
        schema="id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint,"
        " peak_popularity double",
    )

    def schemas(self) -> dict[str, str]:
        return {self.spells.name: self.spells.schema}

    def changes(self) -> DataFrame:
        return (
            self.read_stream("incoming_movies")
            .filter("id IS NOT NULL")
            .select("arrival_id", "seen_at", "id", "popularity")
            .dropDuplicates(["arrival_id"])
        )

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, TableFiles]:
        daily_df = batch_df.groupBy("id", *named(day="date(seen_at)")).agg(
            *named(
                first_seen="min(seen_at)",
                last_seen="max(seen_at)",
                sightings="count(*)",
                peak_popularity=f"max({VALID_POPULARITY})",
            )
        )
        intervals_df = materialize(daily_df.drop("day"))
        existing_df = self.spells.read(snapshot).join(intervals_df, "id", "left_semi")
        return self.spells.updated(
            snapshot, _merge_intervals(existing_df.unionByName(intervals_df))
        )

    def result(self) -> DataFrame:
        return self.spells.read(self.store.current())


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY id ORDER BY first_seen, last_seen"
    prev_max_end = f"max(last_seen) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals_df.select(
            "*", *named(after_gap=f"first_seen > {prev_max_end} + {SESSION_GAP}")
        )
        .select("*", *named(spell=f"count_if(after_gap) OVER ({window_spec})"))
        .groupBy("id", "spell")
        .agg(
            *named(
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
                sightings="sum(sightings)",
                peak_popularity="max(peak_popularity)",
            )
        )
        .drop("spell")
    )
