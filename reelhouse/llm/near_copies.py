"""Near-duplicate detection by an exact Jaccard similarity join on word shingles.

The join uses parity sketches to find candidates and reports matches as connected components.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative's sketch is split into blocks per size band. By the pigeonhole principle,
   similar documents agree on at least one of a few blocks (``kernels.parity``), so these serve as
   *blocking keys*. Most documents share no key with any other and need no further work.
3. Each remaining document is assigned to its most frequent key, its *home* key. Each home group is
   split into tiles of bounded size, within which pairs are filtered by Hamming distance and then
   verified on their shingle sets. This takes linear time and connects most of each duplicate group.
4. Keys that still span multiple components are then searched exhaustively, tile by tile, skipping
   pairs already in the same component. No link is missed, and the pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelhouse.functions import named
from reelhouse.graph.components import connected_components
from reelhouse.llm.frames import (
    wrap_rows,
    limit_arrow_batches,
    join_lookup,
    deduplicate_by_id,
    with_checkpoint_cleanup,
    checkpoint,
    checkpoint_with_metrics,
    unwrap_rows,
)
from reelhouse.llm.kernels.parity import MAX_RARITY, RARITY_SLOTS, ShingleSketcher
from reelhouse.operators.skew import SkewAwareGrouping, with_salted_totals

TILE_LOAD = 500_000
LARGE_COMPONENT = 64

# A document's contribution to a tile's load: its shingle count plus a fixed comparison overhead.
_COST_EXPR = "(n_shingles + 500)"


def find_near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``min_percent``.

    Requires ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    minimum id in the component. Text is split on ASCII whitespace, and A to Z are lowercased. A
    document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams.

    ``count_links`` adds an ``n_links`` column. Unlike finding the components, this takes time
    proportional to the number of links between distinct texts.

    A text with fewer than ``shingle_words`` words is a single shingle. Texts that are null or have
    no words match nothing. Long texts are never truncated. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored, and empty
    input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("Expected shingle_words >= 1 and 0 < min_percent <= 100.")
    limit_arrow_batches(documents.sparkSession)
    return _run_similarity_join(
        documents, ShingleSketcher(shingle_words, min_percent), count_links
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate component, preserving all columns.

    Components come from ``find_near_duplicate_components``. Duplicate ids are first deduplicated by
    keeping the maximum row. Rows with a null id pass through unchanged.
    """
    rows = wrap_rows(documents, doc_id=col("doc_id").cast("long"))
    unique_rows = deduplicate_by_id(rows, "doc_id")
    components = find_near_duplicate_components(
        unique_rows.select("doc_id", "row.text"), **options
    )
    duplicate_ids = components.filter("doc_id <> component_id").select("doc_id")
    deduplicated = join_lookup(unique_rows, duplicate_ids, "doc_id", "left_anti")
    return unwrap_rows(deduplicated.unionByName(rows.filter("doc_id IS NULL")))


@with_checkpoint_cleanup
def _run_similarity_join(
    documents: DataFrame, sketcher: ShingleSketcher, count_links: bool
) -> DataFrame:
    texts = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id"
    )
    profiles = checkpoint(
        texts.mapInArrow(
            partial(sketcher.profiles, rarity=_build_rarity_table(texts, sketcher)),
            "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>",
        )
    )
    digest_aggs = {"first": "min(doc_id)", "copies": "count(*)"}
    grouped = with_salted_totals(
        profiles.drop("keys"), "digest", "doc_id", **digest_aggs
    )
    node_expr = "IF(n_shingles = 0, doc_id, first) AS node"
    members = checkpoint(
        grouped.selectExpr("doc_id", "n_shingles", "copies", node_expr)
    )
    duplicate_ids = members.filter("doc_id <> node").select("doc_id")
    candidates = _Candidates.among(
        join_lookup(profiles, duplicate_ids, "doc_id", "left_anti"), texts, sketcher
    )

    components = candidates.components()
    columns = ["nvl(component, node) AS component_id"]
    if count_links:
        components = components.join(candidates.link_counts(members), "node")
        columns.append("nvl(links, 0) + IF(n_shingles = 0, 0, copies - 1) AS n_links")
    return join_lookup(members, components, "node", "left").selectExpr(
        "doc_id", "n_shingles", *columns
    )


def _build_rarity_table(texts: DataFrame, sketcher: ShingleSketcher) -> np.ndarray:
    """Build a fixed-size lookup table of rarity by shingle hash, where frequent shingles score low.

    The table only affects which blocks become keys, and so the number of false-positive candidates.
    """
    slot_counts = (
        texts.mapInArrow(sketcher.common_shingles, "slot int, documents bigint")
        .groupBy("slot")
        .agg(*named(documents="sum(documents)"))
        .toArrow()
    )
    rarity = np.full(RARITY_SLOTS, MAX_RARITY, np.uint16)
    rarity[slot_counts["slot"].to_numpy()] = 1 + MAX_RARITY / np.sqrt(
        slot_counts["documents"].to_numpy()
    )
    return rarity


@dataclass(frozen=True)
class _Candidates:
    """Postings for keys ``shared`` by multiple documents, and those documents' shingle ``sets``."""

    sketcher: ShingleSketcher
    shared: DataFrame
    by_key: SkewAwareGrouping
    sets: DataFrame

    @classmethod
    def among(
        cls, profiles: DataFrame, texts: DataFrame, sketcher: ShingleSketcher
    ) -> _Candidates:
        postings = profiles.selectExpr("doc_id", "n_shingles", "explode(keys) AS key")
        by_key = SkewAwareGrouping.of(postings, "key")
        with_counts = by_key.with_totals(postings, crowd="count(*)", host="min(doc_id)")
        shared = checkpoint(with_counts.filter("crowd > 1"))
        candidate_texts = join_lookup(
            texts, shared.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sets = checkpoint(
            candidate_texts.mapInArrow(
                sketcher.shingle_sets, "doc_id bigint, shingles binary"
            )
        )
        return cls(sketcher, shared, by_key, sets)

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``node``."""
        home_components = self._connected(
            _assign_home_tiles(self.shared)
        ).withColumnRenamed("node", "doc_id")
        initial_components = checkpoint(
            self.sets.join(home_components, "doc_id", "left").selectExpr(
                "doc_id",
                "nvl(component, doc_id) AS component",
                f"IF(nodes >= {LARGE_COMPONENT}, component, NULL) AS large",
            )
        )
        unresolved, metrics = checkpoint_with_metrics(
            self._unsettled(initial_components), postings="count(*)"
        )
        if not metrics["postings"]:
            return initial_components.selectExpr("doc_id AS node", "component")
        merged_components = self._connected(_assign_overlap_tiles(unresolved))
        merges = merged_components.selectExpr(
            "node AS component", "component AS merged"
        )
        return join_lookup(initial_components, merges, "component", "left").selectExpr(
            "doc_id AS node", "nvl(merged, component) AS component"
        )

    def link_counts(self, members: DataFrame) -> DataFrame:
        """Count each ``node``'s ``links`` to documents with a different shingle set."""
        singletons = self.shared.selectExpr(
            "*", "doc_id AS component", "bigint(NULL) AS large"
        )
        assignments = _assign_overlap_tiles(singletons).join(
            members.select("doc_id", "copies"), "doc_id"
        )
        counts = self._in_tiles(
            assignments, self.sketcher.count_tile, "node bigint, links bigint"
        )
        return counts.groupBy("node").agg(*named(links="sum(links)"))

    def _unsettled(self, components: DataFrame) -> DataFrame:
        """Return the postings for keys that span more than one component."""
        labelled = join_lookup(self.shared.drop("host"), components, "doc_id")
        range_aggs = {"lowest": "min(component)", "highest": "max(component)"}
        return (
            self.by_key.with_totals(labelled, **range_aggs)
            .filter("lowest < highest")
            .drop(*range_aggs)
        )

    def _connected(self, assignments: DataFrame) -> DataFrame:
        edges = self._in_tiles(
            assignments, self.sketcher.link_tile, "a bigint, b bigint"
        )
        return connected_components(edges)

    def _in_tiles(
        self, assignments: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        def apply_kernel(tile: pa.Table) -> pa.Table:
            return kernel(tile)

        return (
            assignments.join(self.sets, "doc_id")
            .groupBy("tile")
            .applyInArrow(apply_kernel, schema)
        )


def _select_home_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Select each document's posting with the most frequent key."""
    home_posting = F.max(struct("crowd", "key", "n_shingles", *columns)).alias("home")
    return postings.groupBy("doc_id").agg(home_posting).select("doc_id", "home.*")


def _assign_home_tiles(postings: DataFrame) -> DataFrame:
    """Assign each document to one tile of its home key, and the key's lowest id to all its tiles."""
    salt = f"pmod(xxhash64(doc_id), ceil(crowd * {_COST_EXPR} / {TILE_LOAD}))"
    return (
        _select_home_postings(postings, "host")
        .selectExpr(
            f"xxhash64(key, {salt}) AS tile", "explode(array(doc_id, host)) AS doc_id"
        )
        .distinct()
        .selectExpr("*", "doc_id AS component")
    )


def _assign_overlap_tiles(postings: DataFrame) -> DataFrame:
    """Assign tiles so that any two documents with a common key share a tile or a large component.

    Documents are grouped (``party``) by home key and, if they belong to one, by large component.
    Each pair of groups (``meeting``) is compared once, regardless of how many keys they share, and
    includes only the documents that share a key with the other group. A large group pair is split
    into a grid of tiles, with each pair of documents on opposite sides of exactly one tile.
    """
    groups = _select_home_postings(postings, "large").selectExpr(
        "doc_id", "xxhash64(key, large) AS party"
    )
    group_postings = join_lookup(postings, groups, "doc_id")
    groups_by_key = group_postings.selectExpr(
        "key", "party AS other", "large AS other_large"
    ).distinct()
    pair_members = checkpoint(
        join_lookup(group_postings, groups_by_key, "key")
        .filter("nvl(large <> other_large, true)")
        .selectExpr(
            "doc_id",
            "component",
            "n_shingles",
            "xxhash64(least(party, other), greatest(party, other)) AS meeting",
            "party <= other AS in_rows",
            "party >= other AS in_columns",
        )
        .distinct()
    )
    grids = with_salted_totals(
        pair_members,
        "meeting",
        "doc_id",
        n_rows=f"ceil(sum(IF(in_rows, {_COST_EXPR}, 0)) / {TILE_LOAD})",
        n_columns=f"ceil(sum(IF(in_columns, {_COST_EXPR}, 0)) / {TILE_LOAD})",
    )
    own_index = "pmod(xxhash64(doc_id), IF(in_rows, n_rows, n_columns))"
    opposite_index = "explode(sequence(0, IF(in_rows, n_columns, n_rows) - 1))"
    is_row_side = "in_rows AND (NOT in_columns OR own < facing)"
    tile = f"IF({is_row_side}, xxhash64(meeting, own, facing), xxhash64(meeting, facing, own))"
    assignments = grids.select("*", *named(own=own_index, facing=opposite_index))
    side = f"IF(in_rows AND in_columns AND own = facing, doc_id, bigint({is_row_side}))"
    return assignments.select("doc_id", "component", *named(tile=tile, side=side))
