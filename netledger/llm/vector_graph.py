"""Build and search the nearest-neighbour graph of one shard of unit vectors (Subramanya et al. 2019).

Operations are vectorised over all nodes. A graph is a matrix with one adjacency list per row,
padded with self-loops.
"""

import numpy as np

from netledger.llm.batches import concat_ranges


def build_adjacency(
    sources: np.ndarray,
    targets: np.ndarray,
    n_nodes: int,
    max_degree: int | None = None,
) -> np.ndarray:
    """Build a graph from an edge list, keeping each node's first ``max_degree`` edges."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.tile(np.arange(n_nodes)[:, None], max(degrees.max(), 1))
    graph[sources[order], concat_ranges(np.zeros(n_nodes, int), degrees)] = targets[
        order
    ]
    return graph[:, :max_degree]


def robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Prune each node's candidates to at most ``degree`` neighbours.

    Each step selects the closest remaining candidate and drops those at least ``alpha`` times closer
    to it than to the node. This leaves short and long edges in diverse directions, which keeps the
    graph navigable by greedy search.
    """
    nodes = np.arange(len(distances))
    remaining = np.where(
        candidates == nodes[:, None], np.inf, distances[nodes[:, None], candidates]
    )
    neighbours = []
    for _ in range(degree):
        closest = remaining.argmin(axis=1)
        neighbours.append(
            np.where(
                np.isfinite(remaining[nodes, closest]),
                candidates[nodes, closest],
                nodes,
            )
        )
        remaining[
            alpha * distances[neighbours[-1][:, None], candidates] <= remaining
        ] = np.inf
    return np.column_stack(neighbours)


def build_graph(
    vectors: np.ndarray, degree: int, alpha: float, seed: int
) -> np.ndarray:
    """Build the graph by pruning each node's nearest and random candidates, adding reverse edges and pruning again."""
    n_nodes = len(vectors)
    vectors32 = vectors.astype(np.float32)
    distances = np.sqrt(np.maximum(2 - 2 * (vectors32 @ vectors32.T), 0))
    np.fill_diagonal(distances, 0)
    n_nearest = min(degree, n_nodes)
    nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
    random_nodes = np.random.default_rng(seed).integers(n_nodes, size=(n_nodes, degree))
    forward = robust_prune(
        distances, np.hstack([nearest, random_nodes]), degree // 2, alpha
    )
    sources = np.tile(np.arange(n_nodes), forward.shape[1])
    backward = build_adjacency(forward.T.ravel(), sources, n_nodes, 2 * degree)
    return robust_prune(
        distances, np.hstack([forward, backward, random_nodes]), degree, alpha
    )


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` closest nodes found for each query by best-first beam search from the medoid."""
    vectors32 = vectors.astype(np.float32)
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    beams = np.full((len(queries), width), medoid)
    beam_scores = np.full((len(queries), width), -np.inf, np.float32)
    beam_scores[:, 0] = vectors32[queries] @ vectors32[medoid]
    unvisited = np.isfinite(beam_scores)
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, medoid] = True
    while len(active := np.flatnonzero(unvisited.any(axis=1))):
        best = unvisited[active].argmax(axis=1)
        unvisited[active, best] = False
        neighbours = graph[beams[active, best]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        scores = np.where(
            is_new,
            np.einsum("qnd,qd->qn", vectors32[neighbours], vectors32[queries[active]]),
            -np.inf,
        )
        order = np.argsort(-np.hstack([beam_scores[active], scores]), axis=1)[:, :width]
        for state, additions in (
            (beams, neighbours),
            (beam_scores, scores),
            (unvisited, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], additions]), order, axis=1
            )
    return beams


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean matrix of the nodes found with cosine similarity of at least ``min_cosine`` to each query.

    The initial frontier is the greedy search's beam plus the query node. The search then expands
    every node that is in range, so the number of results is unbounded.
    """
    frontier = np.zeros((len(queries), len(vectors)), bool)
    np.put_along_axis(
        frontier,
        np.column_stack([greedy_search(vectors, graph, queries, width), queries]),
        True,
        axis=1,
    )
    seen = frontier.copy()
    in_range = np.zeros_like(frontier)
    while len(nodes := np.flatnonzero(frontier.any(axis=0))):
        rows, columns = np.nonzero(
            frontier[:, nodes] & (vectors[queries] @ vectors[nodes].T >= min_cosine)
        )
        in_range[rows, nodes[columns]] = True
        frontier[rows[:, None], graph[nodes[columns]]] = True
        frontier &= ~seen
        seen |= frontier
    return in_range
