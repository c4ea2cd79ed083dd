"""Multi-source breadth-first search over undirected ``src, dst`` edges.

Seeds are batched into *blocks* of 64. Each node has one ``mask`` per block, with a bit for each seed that reached it.
Searches in a block share one traversal, so a hub's edges are expanded once per block and hop, not once per seed.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from footfall.operators.skew import lookup_join
from footfall.runtime import materialize


class Reachability(NamedTuple):
    """The nodes reachable from a set of seed nodes.

    Attributes:
        blocks: The ``seeds`` of each ``block``, ordered by bit position.
        levels: Per ``block``, ``node`` and ``hops``, the ``mask`` of seeds whose shortest path has that many hops.
    """

    blocks: DataFrame
    levels: DataFrame

    @classmethod
    def search(cls, edges: DataFrame, seeds: DataFrame, depth: int) -> Reachability:
        """Traverse up to ``depth`` hops from every ``seed``. Each hop materializes only its own frontier."""
        seed_blocks = (
            seeds.select("seed")
            .distinct()
            .withColumn("block", shiftright(monotonically_increasing_id(), 6))
        )
        blocks = materialize(
            seed_blocks.groupBy("block").agg(collect_list("seed").alias("seeds"))
        )
        start_nodes = blocks.selectExpr("block", "posexplode(seeds) AS (bit, node)")
        frontiers = [
            start_nodes.selectExpr("block", "node", "shiftleft(1L, bit) AS mask")
        ]

        adjacency = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, next)")
        while len(frontiers) <= depth and not frontiers[-1].isEmpty():
            neighbours = lookup_join(adjacency, frontiers[-1], "node").selectExpr(
                "block", "next AS node", "mask", "0L AS seen"
            )
            # Edges are undirected, so any neighbour a seed has already visited is in the last two frontiers.
            visited = (
                frontier.selectExpr("block", "node", "0L", "mask")
                for frontier in frontiers[-2:]
            )
            nodes = reduce(DataFrame.union, visited, neighbours).groupBy(
                "block", "node"
            )
            frontiers.append(
                materialize(
                    nodes.agg(expr("bit_or(mask) & ~bit_or(seen) AS mask")).filter(
                        "mask != 0"
                    )
                )
            )
        levels = (
            frontier.selectExpr("*", f"{hops}L AS hops")
            for hops, frontier in enumerate(frontiers)
        )
        return cls(blocks, reduce(DataFrame.union, levels))

    def staying(self, edges: DataFrame) -> DataFrame:
        """Return induced subgraph edges per ``block``, with the ``mask`` of seeds that reached both endpoints."""
        node_masks = self.levels.groupBy("block", "node").agg(bit_or("mask"))
        with_src_mask = lookup_join(
            edges, node_masks.toDF("block", "src", "src_mask"), "src"
        )
        with_both_masks = lookup_join(
            with_src_mask, node_masks.toDF("block", "dst", "dst_mask"), ["block", "dst"]
        )
        return with_both_masks.selectExpr(
            "block", "src_mask & dst_mask AS mask", *edges.columns
        ).filter("mask != 0")

    def per_seed(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``seed`` encoded by its ``block`` and ``mask``."""
        seed_expr = (
            "explode(filter(seeds, (seed, bit) -> bit_get(mask, bit) = 1)) AS seed"
        )
        return lookup_join(df, self.blocks, "block").selectExpr(
            seed_expr, *df.drop("block", "mask").columns
        )
