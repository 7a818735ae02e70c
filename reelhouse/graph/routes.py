"""Pre-partitioned graph links for iterative message passing.

The links are hash-partitioned once by each side and cached. An iteration then shuffles one narrow
message per link, never the links themselves, and joins and aggregates in partitions of bounded
size, without sorting. Hubs (hot keys) are excluded from this partitioning: their values are
broadcast, and their incoming messages are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelhouse.graph.network import OPPOSITE_SIDE, BipartiteGraph
from reelhouse.operators.skew import SkewAwareGrouping, Transform
from reelhouse.session import run_concurrently

# Use one partition per core as long as the partition size stays within these bounds.
MIN_PARTITION_LINKS = 20_000
MAX_PARTITION_LINKS = 1_000_000


@dataclass(frozen=True)
class PartitionedLinks:
    """Each side's hubs, hub links, and remaining links partitioned by that side (``dealt``)."""

    link_count: int
    partitions: int
    hubs: dict[str, SkewAwareGrouping]
    hub_links: dict[str, DataFrame]
    dealt: dict[str, DataFrame]

    @classmethod
    @contextmanager
    def along(cls, graph: BipartiteGraph) -> Iterator[PartitionedLinks]:
        """Partition and cache the links for a ``with`` block, which must materialize its output."""
        links = graph.links.select(*OPPOSITE_SIDE)
        spark = graph.links.sparkSession
        cores = min(
            spark.sparkContext.defaultParallelism,
            graph.link_count // MIN_PARTITION_LINKS,
        )
        partitions = max(cores, ceil(graph.link_count / MAX_PARTITION_LINKS), 1)
        hubs = graph.groupings
        hub_links = {}
        cached_links = {}
        with ExitStack() as stack:
            for side, other_side in OPPOSITE_SIDE.items():
                hub_links[side] = hubs[side].hot_rows(links)
                # Messages sorted by destination compress better in the shuffle.
                non_hub_links = (
                    hubs[side].cold_rows(links).repartition(partitions, side)
                )
                cached_links[side] = non_hub_links.sortWithinPartitions(
                    other_side
                ).persist()
                stack.callback(cached_links[side].unpersist)
            # Spark only uses a cache's partitioning once the cache is materialized.
            run_concurrently(
                spark, {side: df.count for side, df in cached_links.items()}
            )
            yield cls(graph.link_count, partitions, hubs, hub_links, cached_links)

    def placed(self, values: DataFrame, side: str) -> DataFrame:
        """Co-partition node values (one row per node) with the links for a shuffle hash join."""
        return values.repartition(self.partitions, side).hint("shuffle_hash")

    def send(self, values: DataFrame, side: str) -> DataFrame:
        """Emit one message per link: the values of its ``side`` node and the destination node."""
        messages = self._from_ordinary(self.placed(values, side), side)
        if not self.hubs[side].hot_hashes:
            return messages
        return messages.unionByName(
            self._from_hubs(self.hubs[side].hot_rows(values), side)
        )

    def receive(
        self, messages: DataFrame, side: str, transform: Transform
    ) -> DataFrame:
        """Partition messages by ``side`` so ``transform`` can group without another shuffle."""
        return self.hubs[side].apart(
            messages,
            lambda df: transform(df.repartition(self.partitions, side)),
            transform,
        )

    def meet(
        self, messages: DataFrame, values: DataFrame, side: str, transform: Transform
    ) -> DataFrame:
        """Like ``receive``, but first join each message to the values of its destination node."""
        hubs = self.hubs[side]
        partitioned_values = self.placed(values, side)
        return hubs.apart(
            messages,
            lambda df: transform(
                df.repartition(self.partitions, side).join(partitioned_values, side)
            ),
            lambda df: transform(df.join(broadcast(hubs.hot_rows(values)), side)),
        )

    def answer(self, messages: DataFrame, side: str, transform: Transform) -> DataFrame:
        """Aggregate messages to one row per node with ``transform``, and send the results back."""

        def reply_from_non_hubs(df: DataFrame) -> DataFrame:
            values = transform(df.repartition(self.partitions, side))
            return self._from_ordinary(values.hint("shuffle_hash"), side)

        return self.hubs[side].apart(
            messages,
            reply_from_non_hubs,
            lambda df: self._from_hubs(transform(df), side),
        )

    def _from_ordinary(self, values: DataFrame, side: str) -> DataFrame:
        return _propagate_values(self.dealt[side], values, side)

    def _from_hubs(self, values: DataFrame, side: str) -> DataFrame:
        return _propagate_values(self.hub_links[side], broadcast(values), side)


def _propagate_values(links: DataFrame, values: DataFrame, side: str) -> DataFrame:
    return links.join(values, side).select(
        *values.drop(side).columns, OPPOSITE_SIDE[side]
    )
