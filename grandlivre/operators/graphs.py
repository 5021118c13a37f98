"""Connected components and root resolution for graphs with integer node IDs.

The number of iterations is logarithmic in the path length. Each iteration is checkpointed to shared
storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from grandlivre.operators.joins import keyed_join
from grandlivre.workspace import materialize_as_table

_BATCHES_PER_RUN = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the lowest node ID in its ``component``.

    Self-loops are ignored. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Both use aggregations and joins, so no
    task collects all neighbours of a high-degree node. Components that have converged to a star
    are excluded from later iterations.
    """
    src, dst = edges.columns
    links = (
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("lower"))
        .filter(F.col("node") != F.col("lower"))
        .distinct()
        .transform(_compress_paths_locally)
        .transform(materialize_as_table)
    )
    stars = links.limit(0)
    while not (
        unconverged := materialize_as_table(_unconverged_centres(links))
    ).isEmpty():
        stars = stars.union(keyed_join(links, unconverged, "lower", "anti"))
        remaining = keyed_join(links, unconverged, "lower", "semi")
        links = materialize_as_table(
            _compress_paths_locally(_small_star(_large_star(remaining)))
        )
    stars = stars.union(links)
    return stars.union(stars.select("lower", "lower").distinct()).toDF(
        "node", "component"
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to each child's (``node``, ``parent``) row, plus a row per root.

    Expects one row per child. Both columns are null if the parent chain leads into a cycle.
    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    initial = {
        "reached": F.col("parent"),
        "depth": lit(1).cast("long"),
        "at_root": lit(False),
    }
    pending = materialize_as_table(links.withColumns(initial))
    resolved = pending.limit(0)
    while True:
        pending = materialize_as_table(
            _jump_pointers(pending, pending.unionByName(resolved))
        )
        newly_resolved = pending.filter("at_root")
        # The pending node nearest a root always resolves, so if none did, the rest have no root.
        if newly_resolved.isEmpty():
            break
        resolved = resolved.unionByName(newly_resolved)
        pending = pending.filter(~F.col("at_root"))

    rooted = resolved.select("node", "parent", F.col("reached").alias("root"), "depth")
    roots = rooted.select(
        F.col("root").alias("node"), "root", lit(0).alias("depth")
    ).distinct()
    return rooted.unionByName(roots, allowMissingColumns=True).unionByName(
        pending.select("node", "parent"), allowMissingColumns=True
    )


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    next_hops = pointers.select(
        F.col("node").alias("reached"),
        struct("reached", "depth", "at_root").alias("onward"),
    )
    return keyed_join(pending, next_hops, "reached").select(
        "node",
        "parent",
        coalesce("onward.reached", "reached").alias("reached"),
        (F.col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.at_root", lit(True)).alias("at_root"),
    )


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = _lowest_neighbours(links).withColumnRenamed("node", "lower")
    new_lower = coalesce("lowest", "lower").alias("lower")
    return (
        keyed_join(links, min_neighbours, "lower").select("node", new_lower).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_node = when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return (
        keyed_join(links, _lowest_neighbours(links), "node")
        .select(new_node.alias("node"), F.col("lowest").alias("lower"))
        .distinct()
    )


def _unconverged_centres(links: DataFrame) -> DataFrame:
    """Return the ``lower`` endpoints of all edges incident to an inner node.

    An inner node has a lower neighbour and at least one other neighbour.
    """
    endpoints = links.select("lower", explode(array("lower", "node")).alias("end"))
    is_inner = (F.min("lower") < F.col("end")) & (count("*") > 1)
    inner_nodes = (
        endpoints.groupBy("end").agg(is_inner.alias("is_inner")).filter("is_inner")
    )
    return keyed_join(endpoints, inner_nodes, "end", "semi").select("lower").distinct()


def _compress_paths_locally(links: DataFrame) -> DataFrame:
    """Compress paths into stars within each chunk of Arrow batches to save global iterations."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_RUN):
            edges = np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(edges, return_inverse=True)
            edges = node_indices.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (edges[0] != edges[1]).any():
                np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                edges = parent[edges]
            is_leaf = nodes != nodes[parent]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "lower": nodes[parent][is_leaf]}
            )

    return links.mapInArrow(compress_paths, "node long, lower long")
