"""Graph algorithms on an edge table ``src, dst``. Iterations materialize to shared storage to truncate lineage."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from footfall.operators.reach import Reachability
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, temporary_tables

_LOCAL_EDGES = 1_000_000
_TABLES_AT_ONCE = 16


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count the edges incident to each ``node``. A self-loop counts once; reciprocal edges count separately."""
    endpoints = edges.selectExpr("explode(array_distinct(array(src, dst))) AS node")
    return endpoints.groupBy("node").agg(expr("count(*) AS degree"))


def with_degrees(edges: DataFrame) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree`` to each edge."""
    degrees, result = compute_degrees(edges), edges
    for endpoint in ("src", "dst"):
        result = lookup_join(
            result,
            degrees.selectExpr(f"node AS {endpoint}", f"degree AS {endpoint}_degree"),
            endpoint,
        )
    return result.select(*edges.columns, "src_degree", "dst_degree")


def compute_ego_graph_sizes(edges: DataFrame) -> DataFrame:
    """Return the ``neighbours`` count, ``degree`` and ego graph ``edges`` count for each ``node`` with edges."""
    self_loops = (
        edges.where("src = dst")
        .groupBy(expr("src AS node"))
        .agg(expr("count(*) AS loops"))
    )
    oriented_edges, triangles = _find_triangles(edges)
    opposite_edge_counts = triangles.selectExpr(
        "stack(3, low, above_high[top], high, above_low[top], top, weight) AS (node, edges)"
    )

    adjacency = oriented_edges.selectExpr(
        "stack(2, low, high, high, low) AS (node, other)", "weight"
    )
    neighbour_counts = lookup_join(
        adjacency, self_loops.withColumnRenamed("node", "other"), "other", "left"
    ).selectExpr(
        "node",
        "1L AS neighbours",
        "weight AS degree",
        "weight + nvl(loops, 0) AS edges",
    )
    self_loop_counts = self_loops.selectExpr(
        "node", "0L AS neighbours", "loops AS degree", "loops AS edges"
    )
    counts = neighbour_counts.unionByName(self_loop_counts).unionByName(
        opposite_edge_counts, allowMissingColumns=True
    )
    return counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("neighbours", "degree", "edges"))
    )


def find_ego_graph_edges(
    edges: DataFrame, seeds: DataFrame, depth: int = 1
) -> DataFrame:
    """Return the edges with both endpoints within ``depth`` hops of each ``seed``, ignoring direction.

    A negative depth returns the whole graph once, with a null ``seed``.
    """
    if depth < 0:
        return edges.selectExpr("string(NULL) AS seed", "*")
    if depth != 1:
        reachability = Reachability.search(edges, seeds, depth)
        return reachability.per_seed(reachability.staying(edges))
    # At depth 1, an edge belongs to the ego graphs of its endpoints and of each node that forms a triangle with it.
    # A self-loop also belongs to those of its node's neighbours. This avoids scanning a hub's edges once per neighbour.
    oriented_edges, triangles = _find_triangles(edges)
    triangle_edges = triangles.selectExpr(
        "stack(3, low, high, top, high, low, top, top, low, high) AS (seed, one, other)"
    )
    loop_candidates = oriented_edges.selectExpr(
        "stack(2, low, high, high, high, low, low) AS (seed, one, other)"
    )
    candidates = triangle_edges.union(loop_candidates).selectExpr(
        "seed", "least(one, other) AS one", "greatest(one, other) AS other"
    )
    keyed_edges = edges.selectExpr(
        "*", "least(src, dst) AS one", "greatest(src, dst) AS other"
    )
    incident_edges = edges.selectExpr(
        "explode(array_distinct(array(src, dst))) AS seed", "*"
    )
    ego_edges = incident_edges.unionByName(
        lookup_join(candidates, keyed_edges, ["one", "other"]).drop("one", "other")
    )
    return lookup_join(ego_edges, seeds, "seed", "left_semi")


def find_neighbourhood(edges: DataFrame, seeds: DataFrame, depth: int) -> DataFrame:
    """Return the nodes within ``depth`` hops of each ``seed``, ignoring direction.

    ``hops`` is a node's distance from the seed and ``edges_out`` is its out-degree within the neighbourhood.
    A negative depth returns the whole graph. That is the same for all seeds, so it is returned once, with a null
    ``seed`` and null ``hops``.
    """
    if depth < 0:
        endpoints = edges.selectExpr("stack(2, src, 1L, dst, 0L) AS (node, out)")
        by_node = endpoints.unionByName(
            seeds.selectExpr("seed AS node", "0L AS out")
        ).groupBy("node")
        return by_node.agg(expr("sum(out) AS edges_out")).selectExpr(
            "string(NULL) AS seed", "node", "bigint(NULL) AS hops", "edges_out"
        )
    reachability = Reachability.search(edges, seeds, depth)
    out_degrees = (
        reachability.staying(edges)
        .groupBy("block", "mask", expr("src AS node"))
        .count()
    )
    node_stats = reachability.per_seed(
        reachability.levels.unionByName(out_degrees, allowMissingColumns=True)
    )
    return node_stats.groupBy("seed", "node").agg(
        expr("min(hops) AS hops"), expr("nvl(sum(count), 0) AS edges_out")
    )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, length`` of the shortest directed path for every reachable pair of nodes.

    Once all shortest paths up to length n are known, any longer one has a prefix of length exactly n. Each iteration
    extends only that frontier and stores only new pairs. It joins the frontier to all known paths, doubling n, if
    that yields at most four rows per known path, as on long chains. Otherwise, such as around hubs, it extends the
    frontier by a single edge.
    """
    with temporary_tables(edges.sparkSession) as retain:
        one_hop_paths = materialize(
            edges.selectExpr("src", "dst", "1L AS length").distinct()
        )
        path_dfs, max_length = [one_hop_paths], 1
        while not (
            frontier := path_dfs[-1]
            .where(f"length = {max_length}")
            .selectExpr("src", "dst AS via")
        ).isEmpty():
            paths = reduce(DataFrame.union, path_dfs)
            if len(path_dfs) == _TABLES_AT_ONCE:
                path_dfs = [paths := materialize(paths)]
            use_doubling = _doubling_is_cheap(frontier, paths)
            suffixes = (paths if use_doubling else one_hop_paths).selectExpr(
                "src AS via", "dst", f"length + {max_length} AS length"
            )
            extended = (
                lookup_join(frontier, suffixes, "via")
                .groupBy("src", "dst")
                .agg(F.min("length").alias("length"))
            )
            path_dfs.append(
                materialize(extended.join(paths, ["src", "dst"], "left_anti"))
            )
            max_length += max_length if use_doubling else 1
        return retain(reduce(DataFrame.union, path_dfs))


def connected_components(
    edges: DataFrame, local_edges: int = _LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` connected to another with a representative of its ``component``, ignoring direction.

    Each iteration maps every node to the minimum of itself and its neighbours, then continues on the contracted
    graph. Nodes are ordered by hash, so even a long chain shrinks by a roughly constant factor per iteration.
    Before each shuffle, tasks reduce chunks of up to ``local_edges`` edges to star graphs.
    """

    def min_by_hash_expr(column: str) -> str:
        return f"min(struct(xxhash64({column}), {column} AS node)).node"

    with temporary_tables(edges.sparkSession) as retain:
        mappings = []
        remaining = edges.select("src", "dst")
        while not (
            star_edges := materialize(
                _contract_local_components(remaining.where("src != dst"), local_edges)
            )
        ).isEmpty():
            candidates = star_edges.selectExpr(
                "stack(2, src, dst, dst, dst) AS (node, centre)"
            )
            mapping = materialize(
                candidates.groupBy("node").agg(
                    expr(f"{min_by_hash_expr('centre')} AS component")
                )
            )
            mappings.append(mapping)
            for endpoint in ("src", "dst"):
                star_edges = lookup_join(
                    star_edges.withColumnRenamed(endpoint, "node"), mapping, "node"
                ).drop("node")
                star_edges = star_edges.withColumnRenamed("component", endpoint)
            remaining = star_edges.distinct()

        labels = (
            mappings.pop()
            if mappings
            else star_edges.selectExpr("src AS node", "dst AS component")
        )
        for mapping in reversed(mappings):
            joined = lookup_join(
                mapping,
                labels.selectExpr("node AS component", "component AS final"),
                "component",
                "left",
            )
            labels = materialize(
                joined.selectExpr("node", "nvl(final, component) AS component")
            )
        return retain(labels)


def _find_triangles(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the oriented edges ``low, high`` with their multiplicity as ``weight``, and the triangles they form.

    Self-loops are excluded. To avoid enumerating all pairs of a hub's neighbours, each edge is oriented towards its
    higher-degree endpoint. This bounds the out-degree by about the square root of the number of edges. A triangle's
    ``top`` is a common out-neighbour of ``low`` and ``high``.
    """
    src_is_lower = "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    oriented_edges = materialize(
        with_degrees(edges.where("src != dst"))
        .groupBy(
            expr(f"if({src_is_lower}, src, dst) AS low"),
            expr(f"if({src_is_lower}, dst, src) AS high"),
        )
        .agg(expr("count(*) AS weight"))
    )
    adjacency = oriented_edges.groupBy("low").agg(
        expr("map_from_entries(collect_list(struct(high, weight))) AS above_low")
    )
    candidates = adjacency.where("size(above_low) > 1").selectExpr(
        "*", "explode(above_low) AS (high, weight)"
    )
    return oriented_edges, lookup_join(
        candidates,
        adjacency.selectExpr("low AS high", "above_low AS above_high"),
        "high",
    ).selectExpr(
        "*",
        "explode(array_intersect(map_keys(above_low), map_keys(above_high))) AS top",
    )


def _doubling_is_cheap(longest: DataFrame, paths: DataFrame) -> bool:
    endpoints = longest.selectExpr("via", "1D AS arriving", "0D AS leaving").union(
        paths.selectExpr("src", "0D", "1D")
    )
    path_counts = endpoints.groupBy("via").agg(
        expr("sum(arriving) AS arriving"), expr("sum(leaving) AS leaving")
    )
    return path_counts.selectExpr(
        "sum(arriving * leaving) <= 4 * sum(leaving)"
    ).first()[0]


def _contract_local_components(edges: DataFrame, local_edges: int) -> DataFrame:
    """Replace each chunk of edges with star graphs linking every node to the minimum node of its local component."""

    def to_stars(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.DataFrame(
            {
                "order": [*chunk["src_order"], *chunk["dst_order"]],
                "node": [*chunk["src"], *chunk["dst"]],
            }
        )
        nodes = pd.Index(
            endpoints.drop_duplicates("node").sort_values(["order", "node"])["node"]
        )
        src = nodes.get_indexer(chunk["src"])
        dst = nodes.get_indexer(chunk["dst"])
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        star_edges = pd.DataFrame({"src": nodes, "dst": nodes[parent]})
        return star_edges[star_edges["src"] != star_edges["dst"]]

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = pd.DataFrame()
        for batch in batches:
            buffer = pd.concat([buffer, batch]) if len(buffer) else batch
            while len(buffer) >= local_edges:
                yield to_stars(buffer.iloc[:local_edges])
                buffer = buffer.iloc[local_edges:]
        if len(buffer):
            yield to_stars(buffer)

    hashed_edges = edges.selectExpr(
        "src", "dst", "xxhash64(src) AS src_order", "xxhash64(dst) AS dst_order"
    )
    return hashed_edges.mapInPandas(contract_partition, edges.schema)
