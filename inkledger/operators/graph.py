"""Connected components and shortest paths over nodes that are linked by a shared token.

A token shared by n nodes is stored as n rows and never expanded into n * n pairs. Each iteration is materialized
to working storage, so query plans stay short and losing an executor costs at most part of one iteration. Its
output is released once the next is written, so storage does not grow with the number of iterations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.kernels.batches import rebatch
from inkledger.kernels.subgraphs import best_connected, search_outwards
from inkledger.operators.combine import union_by_name
from inkledger.operators.skew import can_broadcast, salted_join, with_group_totals
from inkledger.sources.workspace import (
    CountedFrame,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

# Maximum number of edges from its partition that a task processes in one batch.
TASK_EDGES = 1_000_000

# Maximum number of links in a component that is searched by a single task.
TASK_LINKS = 200_000

# Number of hops to search in the large components before checking whether they have split into smaller ones.
HOPS_BEFORE_REGROUPING = 16

# Small components are searched together, in bundles of about this many links.
_EDGES_PER_BUNDLE = 10_000


def _materialize_unless_small(
    rows: DataFrame, max_rows: int, label: str
) -> CountedFrame:
    """Materialize and count ``rows`` to tighten their bound, unless ``max_rows`` already allows a broadcast."""
    return (
        CountedFrame(rows, max_rows)
        if can_broadcast(max_rows)
        else materialize_with_count(rows, label)
    )


def find_shared_tokens(node_tokens: DataFrame) -> DataFrame:
    """Return the distinct ``node`` and ``token`` pairs of shared tokens, with each token's minimum node as ``hub``."""
    with_token_stats = with_group_totals(
        node_tokens.select("node", "token").distinct(),
        ["token"],
        ["node"],
        {"hub": (F.min, "node"), "holders": (F.sum, F.lit(1))},
    )
    return with_token_stats.where(F.col("holders") > 1).select("node", "token", "hub")


def connected_components(node_tokens: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that shares a token. The component id is one of its nodes.

    Each iteration merges every node into the lowest-hash node it is known to be connected to. Considering only
    direct neighbours removes a constant fraction of the nodes regardless of the graph's shape (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020), so the number of iterations is logarithmic.
    Each task also follows paths among its local edges before the shuffle, which avoids most iterations.
    """
    return label_components(find_shared_tokens(node_tokens)).rows


def label_components(links: DataFrame) -> CountedFrame:
    """Compute :func:`connected_components` for a graph given as links from a ``node`` to a ``hub``."""
    edges = materialize_with_count(
        _deduplicate_edges(
            links.select(F.col("node").alias("a"), F.col("hub").alias("b"))
        ),
        "edges",
    )
    merges = []
    while edges.at_most:
        merges.append(
            materialize_with_count(
                _find_merge_targets(edges, seed=len(merges)), "merge"
            )
        )
        if edges.at_most <= TASK_EDGES:
            break
        edges = _contract_edges(edges, merges[-1])
    if not merges:
        return CountedFrame(edges.rows.toDF("node", "component"), 0)
    release_materialized(edges.rows)
    return reduce(_expand_labels, reversed(merges))


def _contract_edges(edges: CountedFrame, merge: CountedFrame) -> CountedFrame:
    """Return the edges between the merged nodes and release the previous edges."""
    contracted = materialize_with_count(
        _deduplicate_edges(
            _remap_nodes(_remap_nodes(edges.rows, "a", "b", merge), "b", "a", merge)
        ),
        "edges",
    )
    release_materialized(edges.rows)
    return contracted


def _expand_labels(labels: CountedFrame, merge: CountedFrame) -> CountedFrame:
    """Propagate component labels back to the pre-merge nodes and release both inputs."""
    expanded = materialize_with_count(
        _remap_nodes(merge.rows, "component", "node", labels), "labels"
    )
    release_materialized(labels.rows, merge.rows)
    return expanded


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: CountedFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it is known to be connected to.

    Edges are coalesced into full partitions because a task only follows paths among its local edges. The last
    iteration fits in a single task, so its result is complete.
    """

    def rank(node_column: str) -> Column:
        return F.xxhash64(node_column, F.lit(seed))

    num_partitions = -(-edges.at_most // TASK_EDGES)
    ranked = edges.rows.coalesce(num_partitions).withColumns(
        {"rank_a": rank("a"), "rank_b": rank("b")}
    )
    local_targets = ranked.mapInArrow(
        lambda batches: map(best_connected, rebatch(batches, TASK_EDGES)),
        "node long, component long",
    )
    if num_partitions == 1:
        return local_targets
    return local_targets.groupBy("node").agg(
        F.min_by("component", rank("component")).alias("component")
    )


def _remap_nodes(
    rows: DataFrame, column: str, salt_column: str, merge: CountedFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets."""
    targets = merge.rows.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    joined = salted_join(rows, targets, [column], [salt_column], "left", merge.at_most)
    return joined.withColumn(column, F.coalesce("_target", column)).select(rows.columns)


def distance_to_sources(node_tokens: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and ``source`` for every node connected to one of the distinct ``sources`` nodes.

    ``source`` is the nearest source, with ties going to the lowest id. Components within the size limit are
    distributed across tasks and searched in one job, regardless of path length. Larger ones use a distributed
    breadth-first search, which quickly exhausts their dense core; the remainder is then split into components again.
    """
    # Hash tokens to a fixed width so that a bound on the row count also bounds the data size.
    links = materialize_with_count(
        find_shared_tokens(node_tokens).withColumn(
            "token", F.unhex(F.sha2("token", 256))
        ),
        "links",
    )
    source_layer = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    layers = [materialize_with_count(source_layer, "layer")]
    small_component_distances = []
    materialized_links = links.rows
    while links.at_most and layers[-1].at_most:
        if (len(layers) - 1) % HOPS_BEFORE_REGROUPING == 0:
            distances, links = _solve_small_components(links, layers[-1])
            small_component_distances.append(distances)
        if links.at_most:
            layer, links, marked_links = _hop(links, layers)
            layers.append(layer)
            release_materialized(materialized_links)
            materialized_links = marked_links
    release_materialized(materialized_links)
    return union_by_name(
        [*(layer.rows for layer in layers), *small_component_distances]
    )


def _hop(
    links: CountedFrame, layers: list[CountedFrame]
) -> tuple[CountedFrame, CountedFrame, DataFrame]:
    """Run one BFS step and return the next layer, the remaining links and the materialized frame backing them.

    A token counts as visited once it has propagated a source to its nodes.
    """
    frontier = layers[-1]
    frontier_links = salted_join(
        links.rows, frontier.rows, ["node"], ["token"], few_rows=frontier.at_most
    )
    tokens = _materialize_unless_small(
        frontier_links.groupBy("token").agg(F.min("source").alias("source")),
        links.at_most,
        "tokens",
    )
    is_visited = F.col("source").isNotNull()
    propagated = salted_join(
        links.rows, tokens.rows, ["token"], ["node"], "left", tokens.at_most
    )
    marked_links, metrics = materialize_with_metrics(
        propagated, "links", left=F.count_if(~is_visited)
    )
    # All tokens of earlier layers are already visited, so a previously seen node can only be in the frontier.
    candidates = union_by_name(
        [
            marked_links.where(is_visited).withColumn("hops", F.lit(len(layers))),
            frontier.rows,
        ]
    )
    nearest = candidates.groupBy("node").agg(
        F.min("hops").alias("hops"), F.min("source").alias("source")
    )
    layer = materialize_with_count(nearest.where(F.col("hops") == len(layers)), "layer")
    release_materialized(tokens.rows)
    return (
        layer,
        CountedFrame(marked_links.where(~is_visited).drop("source"), metrics["left"]),
        marked_links,
    )


def _solve_small_components(
    links: CountedFrame, frontier: CountedFrame
) -> tuple[DataFrame, CountedFrame]:
    """Return the distances within the small components beyond the frontier, and the links of the large ones."""
    remaining_links = materialize(
        salted_join(
            links.rows, frontier.rows, ["node"], ["token"], "left", frontier.at_most
        ),
        "ahead",
    )
    labels = label_components(remaining_links)
    with_component_stats = with_group_totals(
        salted_join(
            remaining_links, labels.rows, ["node"], ["token"], few_rows=labels.at_most
        ),
        ["component"],
        ["node", "token"],
        {"links": (F.sum, F.lit(1)), "entered_at": (F.min, "hops")},
    )
    is_small = F.col("links") <= TASK_LINKS
    reachable, metrics = materialize_with_metrics(
        with_component_stats.dropna(subset="entered_at"),
        "components",
        small=F.count_if(is_small),
        large=F.count_if(~is_small),
    )
    release_materialized(remaining_links, labels.rows)
    bundle_id = F.pmod(
        F.xxhash64("component"), metrics["small"] // _EDGES_PER_BUNDLE + 1
    )
    bundles = (
        reachable.where(is_small).withColumn("bundle", bundle_id).groupBy("bundle")
    )
    large_component_links = CountedFrame(
        reachable.where(~is_small).select(links.rows.columns), metrics["large"]
    )
    return (
        bundles.applyInArrow(search_outwards, "node long, hops int, source long"),
        large_component_links,
    )
