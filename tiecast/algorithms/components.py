"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tiecast.algorithms.messaging import IterationState
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.profiles import symmetrize_edges
from tiecast.sources.scratch import materialize

_POINTER_JUMPS = 3


def component_labels(edges: DataFrame) -> DataFrame:
    """Return a `label` for each edge endpoint: the id of a representative node of its component.

    Each iteration merges every node into a nearby one, chosen by a newly seeded hash. On average
    this shrinks any graph, even a long chain, by a constant factor, giving O(log n) iterations.
    """
    state = IterationState(materialize(edges))
    merge_history = []
    while True:
        merge_history.append(
            materialize(_find_merge_targets(state.rows, seed=len(merge_history)))
        )
        if state.advance(lambda df: _contract(df, merge_history[-1])).isEmpty():
            break
    labels = merge_history.pop()
    for previous_labels in reversed(merge_history):
        labels = relabel(previous_labels, labels)
    return labels


def relabel(labels: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each `label` that matches a `node` in `renames` with that node's label."""
    joined = labels.join(
        renames.selectExpr("node AS label", "label AS renamed"), "label", "left"
    )
    return joined.selectExpr("node", "coalesce(renamed, label) AS label")


def relabel_by_min_id(labels: DataFrame, name: str) -> DataFrame:
    """Replace each label with its minimum node id as `name`, and add its count as `<name>_size`."""
    labels = materialize(labels)
    label_stats = labels.groupBy("label").agg(
        F.min("node").alias(name), count("*").alias(f"{name}_size")
    )
    return labels.join(materialize(label_stats), "label").drop("label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's `component`, identified by its minimum node id, and `component_size`."""
    labels = relabel(nodes.selectExpr("node", "node AS label"), component_labels(edges))
    return relabel_by_min_id(labels, "component")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node in its neighbourhood, then apply pointer jumping."""
    parents = materialize(
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr(f"min_by(neighbor, xxhash64({seed}, neighbor)) AS lowest"))
        .selectExpr(
            "node",
            f"if(xxhash64({seed}, lowest) < xxhash64({seed}, node), lowest, node) AS label",
        )
    )
    targets = parents
    for _ in range(_POINTER_JUMPS):
        targets = relabel(targets, parents)
    return targets


def _contract(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        edges.join(targets.toDF("node_a", "label_a"), "node_a")
        .join(targets.toDF("node_b", "label_b"), "node_b")
        .filter("label_a <> label_b")
        .select(ordered_pair("label_a", "label_b"))
        .distinct()
    )
