"""Shortest paths and connected components over edge tables (source, target) of any size and depth.

Both algorithms alternate between two steps until convergence. Each task first solves bounded blocks
of neighbouring edges locally; a shuffle then propagates the results across blocks. This takes a few
iterations, whereas advancing one hop at a time would take one per edge of the longest path. Every
iteration is materialized, so query plans stay short and a lost executor costs at most one iteration.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    least,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.layouts import INT, TEXT, build_schema
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize, materialize_with_metrics

EDGES_PER_BLOCK = 200_000


def _partition_by_source(edges: DataFrame) -> DataFrame:
    """Range-partition edges to co-locate nearby sources. A high-degree node's edges span several partitions."""
    return edges.repartitionByRange("source", "target").sortWithinPartitions("source")


def _map_edge_blocks(
    edges: DataFrame, block_func: Callable, schema: StructType, block_size: int
) -> DataFrame:
    """Split each partition into blocks of edges and emit the key-value pairs ``block_func`` returns for each."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        while block := list(islice(rows, block_size)):
            result = block_func(block)
            yield pa.record_batch(
                [list(result), list(result.values())], schema=arrow_schema
            )

    return edges.mapInArrow(process_partition, schema)


def _compute_block_depths(block: list[tuple[str, str, int | None]]) -> dict[str, int]:
    """Return the minimum depth of each node reachable within the block from a source of known depth."""
    adjacency = defaultdict(list)
    for source, target, _ in block:
        adjacency[source].append(target)
    queue = sorted({(depth, source) for source, _, depth in block if depth is not None})
    depths = {}
    while queue:
        depth, node = heapq.heappop(queue)
        if node not in depths:
            depths[node] = depth
            for target in adjacency[node]:
                heapq.heappush(queue, (depth + 1, target))
    return depths


def compute_shortest_depths(
    edges: DataFrame, roots: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the shortest directed distance from any of ``roots`` (node) to each reachable node, as (node, depth)."""
    edges = active_edges = materialize(edges.select("source", "target"))
    depths = roots.select("node", lit(0).alias("depth"))
    while True:
        edges_with_depth = lookup_join(
            active_edges, depths.withColumnRenamed("node", "source"), "source"
        )
        block_depths = _map_edge_blocks(
            _partition_by_source(edges_with_depth),
            _compute_block_depths,
            build_schema(node=TEXT, found=INT),
            block_size,
        )
        merged, metrics = materialize_with_metrics(
            depths.unionByName(block_depths, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *alias_columns(
                    before=F.min("depth"), after=least(F.min("depth"), F.min("found"))
                )
            ),
            least_new_depth=F.min(when(~equal_null("before", "after"), col("after"))),
        )
        depths = merged.select("node", col("after").alias("depth"))
        if metrics["least_new_depth"] is None:
            return depths
        # Any shorter path must go through a node that just changed, so depths up to least_new_depth + 1
        # are final. Pruning the edges into those nodes lets the remaining graph fit in ever fewer blocks.
        finalized = depths.where(col("depth") <= metrics["least_new_depth"] + 1).select(
            col("node").alias("target")
        )
        active_edges = lookup_join(edges, finalized, "target", "left_anti")


def _find_block_components(block: list[tuple[str, str]]) -> dict[str, str]:
    """Run union-find on the block, mapping each non-root node to the smallest node in its component."""
    parents = {}

    def find_root(node: str) -> str:
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    for edge in block:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in list(parents)}


def _apply_star_step(edges: DataFrame, higher: bool) -> DataFrame:
    """Link each node's higher (or lower) neighbours to its lowest one. Edges point from higher to lower ids.

    These are the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Using an aggregation and a join avoids collecting adjacency lists.
    """
    reversed_edges = edges.select(*alias_columns(source="target", target="source"))
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("lowest"))
    new_edges = lookup_join(
        reversed_edges if higher else edges, min_neighbours, "source"
    ).select(*alias_columns(source="target", target=coalesce("lowest", "source")))
    if not higher:
        new_edges = new_edges.union(min_neighbours)
    return new_edges.where(col("source") != col("target"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("arrives", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (count_if(col("arrives") == 0) + F.max("arrives")).alias("roles")
    )
    return role_counts.where(col("roles") > 1).isEmpty()


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, component) pairs. A component is labelled by its smallest node, which gets no row of its own."""
    node_type = edges.schema["source"].dataType
    while True:
        edges, metrics = materialize_with_metrics(
            edges.select("source", "target"), edges=count("*")
        )
        is_single_block = metrics["edges"] <= block_size
        partitioned = (
            edges.coalesce(1) if is_single_block else _partition_by_source(edges)
        )
        star_edges = materialize(
            _map_edge_blocks(
                partitioned,
                _find_block_components,
                build_schema(source=node_type, target=node_type),
                block_size,
            )
        )
        if is_single_block or _is_star_forest(star_edges):
            return star_edges.toDF("node", "component")
        edges = _apply_star_step(
            materialize(_apply_star_step(star_edges, higher=True)), higher=False
        )
