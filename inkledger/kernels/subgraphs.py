"""Graph algorithms that run on a task's local subgraph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DISTANCE_SCHEMA = pa.schema(
    {"node": pa.int64(), "hops": pa.int32(), "source": pa.int64()}
)


def best_connected(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find local connected components, labelling each ``node`` with the minimum-rank node of its ``component``.

    ``edges`` has the endpoints ``a`` and ``b``, and their ranks ``rank_a`` and ``rank_b``.
    """
    endpoints, ranks = (
        np.concatenate([edges[f"{prefix}a"], edges[f"{prefix}b"]])
        for prefix in ("", "rank_")
    )
    nodes, first_idx, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = ranks[first_idx].argsort()
    a, b = rank_order.argsort()[inverse].reshape(2, -1)

    parent = np.arange(len(nodes))
    while a.size:
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return pa.record_batch(
        {"node": nodes[rank_order], "component": nodes[rank_order][parent]}
    )


class _BipartiteEdges:
    """Adjacency lists for one direction of a bipartite graph, tracking the minimum source id of each visited target."""

    def __init__(self, origins: np.ndarray, targets: np.ndarray):
        self._targets = targets[np.argsort(origins)]
        self._degrees = np.bincount(origins)
        self._ends = np.cumsum(self._degrees)
        self.reached = np.zeros(targets.max() + 1, bool)
        self.sources = np.full(len(self.reached), np.iinfo(np.int64).max)

    def advance(self, frontier: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Propagate the frontier's source ids to its unvisited targets, and return those as the next frontier."""
        degrees = self._degrees[frontier]
        edge_idx = np.arange(degrees.sum()) + np.repeat(
            self._ends[frontier] - np.cumsum(degrees), degrees
        )
        targets = self._targets[edge_idx]
        candidate_sources = np.repeat(sources[frontier], degrees)
        is_unvisited = ~self.reached[targets]
        np.minimum.at(
            self.sources, targets[is_unvisited], candidate_sources[is_unvisited]
        )
        self.reached[targets] = True
        return np.unique(targets[is_unvisited])


def search_outwards(links: pa.Table) -> pa.Table:
    """Run a multi-source breadth-first search, returning ``hops`` and the nearest ``source`` for unvisited nodes.

    Ties are broken by the lowest source id. ``links`` must contain complete connected components as
    (``node``, ``token``) edges, and all seed nodes must have the same ``hops``.
    """
    node_ids, node_idx = np.unique(links["node"].to_numpy(), return_inverse=True)
    token_idx = pc.dictionary_encode(links["token"].combine_chunks()).indices.to_numpy()
    to_tokens = _BipartiteEdges(node_idx, token_idx)
    to_nodes = _BipartiteEdges(token_idx, node_idx)
    seeds = node_idx[links["hops"].is_valid().to_numpy()]
    to_nodes.reached[seeds], to_nodes.sources[seeds] = (
        True,
        links["source"].drop_null().to_numpy(),
    )

    hops = np.zeros(len(node_ids), np.int32)
    frontier = np.unique(seeds)
    distance = pc.min(links["hops"]).as_py()
    while frontier.size:
        frontier = to_nodes.advance(
            to_tokens.advance(frontier, to_nodes.sources), to_tokens.sources
        )
        hops[frontier] = distance = distance + 1
    return pa.table([node_ids, hops, to_nodes.sources], schema=_DISTANCE_SCHEMA).filter(
        hops > 0
    )
