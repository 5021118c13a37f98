"""Tests for graph operators against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, xxhash64

from grandlivre.operators.graphs import connected_components, resolve_roots
from tests.helpers import make_df, collect_row_counts, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_connected_components_of_path_star_and_random_graphs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(2)
    path_edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    star_edges = [(1500, leaf) for leaf in range(1400, 1600)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = [*path_edges, *path_edges[:5], *star_edges, *random_edges, (5000, 5000)]

    groups = {}
    for src, dst in edges:
        if src != dst:
            merged = groups.get(src, {src}) | groups.get(dst, {dst})
            groups.update(dict.fromkeys(merged, merged))
    components_df = connected_components(make_df(spark, edges, "one long, other long"))
    assert collect_row_counts(components_df) == Counter(
        (node, min(group)) for node, group in groups.items()
    )


def test_long_path_converges_to_one_component(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    edges_df = (
        spark.range(20_000)
        .select(xxhash64("id"), xxhash64(col("id") + 1))
        .toDF("a", "b")
    )
    assert values(
        connected_components(edges_df).groupBy("component").count(), "count"
    ) == [20_001]


def test_resolve_roots_follows_long_chains_and_detects_cycles(spark):
    rng = random.Random(3)
    parents = {node: node + 1 for node in range(70)}
    parents |= {node: rng.randrange(100, 170) for node in range(100, 160)}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    nodes = {*parents, *parents.values()}
    roots_df = resolve_roots(make_df(spark, parents.items(), "node long, parent long"))
    assert collect_row_counts(roots_df) == Counter(
        (node, parents.get(node), *find_root_and_depth(node)) for node in nodes
    )
