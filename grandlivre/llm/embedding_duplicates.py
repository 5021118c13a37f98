"""Near-duplicate vector detection: cross-polytope LSH with double-precision cosine verification.

Two vectors are a candidate pair when one probes a home bucket of the other. Each bucket is verified
by a matrix product inside a task, which emits link counts and a spanning forest rather than pairs.
A pair may collide in several buckets, and is counted only in the one with the smallest key.

Skewed buckets stay cheap and parallel. By the triangle inequality, vectors within half the
threshold angle of a leader form a clique, so their links are counted without pairwise comparison.
The remaining comparisons are partitioned into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from grandlivre.llm.cross_polytope import CrossPolytope
from grandlivre.llm.tasks import offsets
from grandlivre.operators.graphs import connected_components
from grandlivre.operators.joins import (
    keyed_join,
    explode_salts,
    compute_salt,
    replicate_for_salts,
    collect_salt_mask,
    with_group_aggregates,
)
from grandlivre.session import shuffle_partitions
from grandlivre.workspace import materialize_as_table

BLOCK_ROWS = 400
_LARGE_BUCKET_ROWS = 16
_ROUNDING_TOLERANCE = 1e-9


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: CrossPolytope | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows found whose ``embedding`` has a cosine similarity of at least
    ``min_cosine``. ``component_id`` is the minimum id in the connected component, and only that id
    is ``kept``. Vectors that are null, empty, zero, or have a null or non-finite element never
    match, nor do vectors of different dimensions. Duplicate rows match each other, and rows with
    the same id share a component. A row with a null id never matches, has a null component and is
    kept. Other columns are ignored; empty input produces empty output.

    By default, ``index`` is sized for a false negative rate of 1 in 10,000 pairs at the threshold,
    and lower above it, regardless of the number of vectors.
    """
    rows = materialize_as_table(
        embeddings.select(
            col("vec_id").cast("long"),
            "embedding",
            monotonically_increasing_id().alias("node"),
        )
    )
    sq_norm = _dot(col("embedding"), col("embedding"))
    vectors = rows.filter(
        col("vec_id").isNotNull() & (sq_norm > 0) & (sq_norm < math.inf)
    )
    if index is None:
        count, dimensions = rows.agg(
            F.count("*"), mode(array_size("embedding"), True)
        ).first()
        index = CrossPolytope.sized_for(count or 1, dimensions or 1, min_cosine)
    hashed = materialize_as_table(_assign_lsh_buckets(vectors, index))
    cliques = materialize_as_table(_find_cliques(vectors, hashed, min_cosine))
    tiles = _assign_tiles(hashed.join(cliques, "node", "left"), block_rows)
    matches = materialize_as_table(
        _verify_candidates(vectors.join(tiles, "node"), min_cosine, index)
    )

    components = connected_components(
        matches.select("vec_id", "root_id").union(cliques.select("vec_id", "leader_id"))
    )
    clique_links = (F.count("*") - 1).alias("links")
    link_counts = (
        with_group_aggregates(cliques, ["clique"], clique_links, salt_by="node")
        .select("node", "links")
        .union(matches.select("node", "links"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    component_id = coalesce("component", "vec_id")
    return keyed_join(
        rows.join(link_counts, "node", "left"),
        components.toDF("vec_id", "component"),
        "vec_id",
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _normalise_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _assign_lsh_buckets(vectors: DataFrame, index: CrossPolytope) -> DataFrame:
    """Return each vector's home bucket per hash table (``homes``) and its additional ``probes``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim_batch in (batch.filter(dims == dim) for dim in np.unique(dims)):
                buckets = index.buckets(_normalise_rows(dim_batch["embedding"]))
                homes = buckets[:, :, 0]
                probes = buckets[:, :, 1:].reshape(len(dim_batch), -1)
                bucket_columns = {"homes": list(homes), "probes": list(probes)}
                yield pa.record_batch({"node": dim_batch["node"], **bucket_columns})

    return vectors.mapInArrow(
        hash_batches, "node long, homes array<long>, probes array<long>"
    )


def _find_cliques(
    vectors: DataFrame, hashed: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign a ``clique`` to vectors close enough to the leader of a large home bucket."""
    home_buckets = hashed.select("node", explode("homes").alias("bucket"))
    leader_node = min_by("node", xxhash64("node")).alias("clique")
    is_large = (F.count("*") > _LARGE_BUCKET_ROWS).alias("crowded")
    candidates = (
        with_group_aggregates(
            home_buckets,
            ["bucket"],
            leader_node,
            is_large,
            salt_by="node",
            having="crowded",
        )
        .select("node", "clique", compute_salt("node"))
        .distinct()
        .transform(materialize_as_table)
    )
    leaders = replicate_for_salts(
        vectors.toDF("leader_id", "leader", "clique"), candidates, "clique"
    )

    embedding = col("embedding")
    leader = col("leader")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    norm_product = sqrt(_dot(embedding, embedding)) * sqrt(_dot(leader, leader))
    return (
        candidates.join(vectors, "node")
        .join(leaders, ["clique", "salt"])
        .filter(_dot(embedding, leader) >= half_angle_cosine * norm_product)
        .groupBy("node", "vec_id")
        .agg(
            *[
                min_by(key, xxhash64("clique")).alias(key)
                for key in ("clique", "leader_id")
            ]
        )
    )


def _assign_tiles(hashed: DataFrame, block_rows: int) -> DataFrame:
    """Return each vector's ``clique`` and ``tiles``, where a tile is a bucket and a pair of blocks.

    A bucket's largest clique is assigned to the last blocks, which are not paired with each other.
    """
    entries = hashed.select(
        "node",
        coalesce("clique", "node").alias("clique"),
        posexplode(concat("homes", "probes")).alias("place", "bucket"),
        size("homes").alias("tables"),
        compute_salt("node"),
    ).withColumn("at_home", col("place") < col("tables"))
    bucket_stats = (
        entries.groupBy("bucket", "clique")
        .agg(
            F.count("*").alias("size"),
            F.max("at_home").alias("at_home"),
            collect_salt_mask(),
        )
        .groupBy("bucket")
        .agg(
            F.max("at_home").alias("inhabited"),
            F.sum("size").alias("size"),
            F.max(struct("size", "clique")).alias("main"),
            bit_or("salts").alias("salts"),
        )
        .filter(col("inhabited") & (col("size") > col("main.size")))
    )

    is_split = col("size") > block_rows
    in_main = col("clique") == col("main.clique")
    n_main_blocks = when(is_split, ceil(col("main.size") / block_rows)).otherwise(0)
    n_other_blocks = ceil((col("size") - col("main.size")) / block_rows)
    block = when(
        is_split & in_main, n_other_blocks + pmod(xxhash64("node"), n_main_blocks)
    )
    block = block.otherwise(pmod(xxhash64("node"), n_other_blocks))
    n_paired_blocks = n_other_blocks + when(in_main, 0).otherwise(n_main_blocks)
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    return (
        entries.hint("merge")
        .join(explode_salts(bucket_stats), ["bucket", "salt"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .groupBy("node", "clique")
        .agg(
            collect_list(struct("bucket", low, high, "block", "at_home")).alias("tiles")
        )
    )


def _verify_candidates(
    candidates: DataFrame, min_cosine: float, index: CrossPolytope
) -> DataFrame:
    """Return the link count and spanning tree root id of each linked vector in each tile."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            bounds = pairwise(
                offsets(batch["members"].value_lengths().to_numpy()).tolist()
            )
            tiles = zip(
                *[batch[name].to_numpy().tolist() for name in ("bucket", "low", "high")]
            )
            results = [
                _compute_tile_links(
                    members[start:end], bucket, low == high, min_cosine, index
                )
                for (bucket, low, high), (start, end) in zip(tiles, bounds)
            ]
            if link_batches := [result for result in results if result is not None]:
                yield pa.concat_batches(link_batches)

    member = struct("node", "vec_id", "clique", "block", "at_home", "embedding")
    return (
        candidates.select("node", "vec_id", "clique", "embedding", inline("tiles"))
        .repartition(
            shuffle_partitions(candidates.sparkSession), "bucket", "low", "high"
        )
        .groupBy("bucket", "low", "high")
        .agg(collect_list(member).alias("members"))
        .mapInArrow(verify_batches, "node long, vec_id long, links long, root_id long")
    )


def _compute_tile_links(
    members: pa.StructArray,
    bucket: int,
    is_diagonal: bool,
    min_cosine: float,
    index: CrossPolytope,
) -> pa.RecordBatch | None:
    unit_vectors = _normalise_rows(members.field("embedding"))
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine)
    if not (left < right).any():
        return None
    node, vec_id, clique, block, is_home = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "vec_id", "clique", "block", "at_home")
    )
    pair_mask = (
        (left < right)
        & (clique[left] != clique[right])
        & (is_home[left] | is_home[right])
    )
    pair_mask &= is_diagonal | (block[left] != block[right])
    left, right = left[pair_mask], right[pair_mask]
    if not len(left):
        return None

    linked_idx, (left, right) = np.unique(np.stack([left, right]), return_inverse=True)
    for keys in index.buckets(unit_vectors[linked_idx]).swapaxes(0, 1):
        for _ in ("this way", "the other way"):
            home_key = keys[left, :1]
            is_duplicate = ((home_key < bucket) & (home_key == keys[right])).any(axis=1)
            left, right = right[~is_duplicate], left[~is_duplicate]

    root = np.arange(len(linked_idx))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    link_counts = np.bincount(np.concatenate([left, right]), minlength=len(linked_idx))
    columns = {
        "node": node[linked_idx],
        "vec_id": vec_id[linked_idx],
        "links": link_counts,
    }
    return pa.record_batch({**columns, "root_id": vec_id[linked_idx][root]}).filter(
        link_counts > 0
    )
