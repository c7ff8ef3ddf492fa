"""Compute the connected components of a graph given as an edge list of integer ids."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize

# Maximum number of edges passed to the single union-find task.
MAX_UNION_FIND_EDGES = 200_000


def connected_components(
    edges: DataFrame, finish_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for every id in the two columns of ``edges``.

    Each component is labelled with its smallest id. The graph is reduced by randomised contraction
    (Bögeholz, Brand and Todor, ICDE 2020), which removes a constant fraction of the nodes per round
    regardless of graph diameter. Once at most ``finish_edges`` edges remain, a single task finishes
    with union-find.
    """
    edges = materialize(edges.toDF("a", "b"))
    leaders_by_round = []
    while edges.count() > finish_edges:
        leaders_by_round.append(
            materialize(_choose_leaders(edges, len(leaders_by_round)))
        )
        edges = materialize(_contract_edges(edges, leaders_by_round[-1]))

    union_find_result = _run_union_find(edges)
    if not leaders_by_round:
        return union_find_result
    roots = union_find_result.selectExpr("node", "component AS root")
    for leaders in reversed(leaders_by_round):
        roots = materialize(roots.withColumnRenamed("node", "leader"))
        roots = lookup_join(leaders, roots, ["leader"], "left")
        roots = roots.selectExpr("node", "coalesce(root, leader) AS root")
    roots = materialize(roots)
    components = aggregate_by(
        roots, ["root"], "min(node) AS component", "count(*) AS size"
    )
    return lookup_join(roots, components, ["root"]).select("node", "component", "size")


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Assign each node a leader: the node with the smallest hash among it and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({salt}, a) < xxhash64({salt}, b), a, b) AS leader",
    )
    return aggregate_by(
        candidates, ["node"], f"min_by(leader, xxhash64({salt}, leader)) AS leader"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS {endpoint}_leader"
        )
        joined = lookup_join(joined, endpoint_leaders, [endpoint], skewed_like=edges)
    endpoint_exprs = [
        "least(a_leader, b_leader) AS a",
        "greatest(a_leader, b_leader) AS b",
    ]
    return joined.selectExpr(*endpoint_exprs).filter("a <> b").distinct()


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted([find_root(a), find_root(b)])
                parent[high] = low
        roots = [find_root(node) for node in parent]
        sizes = Counter(roots)
        columns = {
            "node": list(parent),
            "component": roots,
            "size": [sizes[r] for r in roots],
        }
        yield pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    schema = "node bigint, component bigint, size bigint"
    return edges.coalesce(1).mapInArrow(union_find, schema)
