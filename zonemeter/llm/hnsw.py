"""Array-backed hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer holds a prefix of the nodes and node 0 is the
entry point. Each layer is an adjacency matrix of neighbour IDs, padded with -1. Searches and insertions run in
vectorized batches that advance in lockstep. Each vector is stored as a float32 direction and a float64 scale,
so vectors of very different magnitudes can share a graph.
"""

from dataclasses import dataclass

import numpy as np

from zonemeter.llm.arrays import concat_ranges

_BATCH_SIZE = 512
# Each step expands one open node per this many retained candidates, which amortizes the cost of sorting them.
_CANDIDATES_PER_EXPANSION = 12
# Vectors are gathered in chunks small enough to fit in the CPU cache.
_MAX_GATHERED_VALUES = 1 << 16


def max_abs_normalize(vectors: np.ndarray) -> np.ndarray:
    """Divide each vector by its largest absolute component, which preserves the ranking of its inner products."""
    return (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)


def _top_k(
    k: int, scores: np.ndarray, *payloads: np.ndarray, stable: bool = True
) -> list[np.ndarray]:
    """Return the top ``k`` scores of each row in descending order, and the matching entries of ``payloads``."""
    indices = (
        np.argsort(-scores, axis=1, stable=stable)[:, :k]
        + np.arange(len(scores))[:, None] * scores.shape[1]
    )
    return [matrix.take(indices) for matrix in (scores, *payloads)]


@dataclass(frozen=True)
class Graph:
    directions: np.ndarray
    scales: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, breadth: int, seed: int
    ) -> "Graph":
        """Build a graph from randomly ordered vectors. Nodes have ``degree`` neighbours, doubled in the base layer."""
        levels = np.random.default_rng(seed).geometric(1 - 1 / degree, len(vectors)) - 1
        sizes = [int((levels >= level).sum()) for level in range(levels.max() + 1)]
        graph = cls.from_flat(
            vectors, np.full(degree * (sizes[0] + sum(sizes)), -1, np.int32), sizes
        )
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted,
                min(
                    len(vectors),
                    inserted + min(max(inserted // 2, degree), _BATCH_SIZE),
                ),
            )
            graph._insert(batch, breadth)
            inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, sizes: list[int]
    ) -> "Graph":
        """Create a graph from the layers concatenated in ``neighbours``, with node counts given by ``sizes``."""
        degree = len(neighbours) // (sizes[0] + sum(sizes))
        parts = np.split(
            neighbours, degree * (sizes[0] + np.cumsum(sizes[:-1], dtype=int))
        )
        layers = [
            part.reshape(size, -1) for part, size in zip(parts, sizes, strict=True)
        ]
        # The inner product of two directions is at most the number of dimensions, so scores cannot overflow.
        return cls(
            max_abs_normalize(vectors),
            np.abs(vectors).max(axis=1).astype(float) / vectors.shape[1],
            layers,
        )

    def flat(self) -> tuple[np.ndarray, list[int]]:
        return np.concatenate([layer.reshape(-1) for layer in self.layers]), [
            len(layer) for layer in self.layers
        ]

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return the top ``breadth`` nodes found for each query, best first and padded with -1."""
        results = []
        for batch in np.array_split(
            max_abs_normalize(queries), len(queries) // _BATCH_SIZE + 1
        ):
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes = self._explore(
                    batch, nodes, self.layers[level], 1 if level else breadth
                )
            results.append(nodes)
        return np.vstack(results)

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with its row of ``nodes``. Padding (-1) scores negative infinity."""
        products = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = _MAX_GATHERED_VALUES // (nodes.shape[1] * queries.shape[1] + 1) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            np.matmul(
                self.directions.take(nodes[chunk], axis=0),
                queries[chunk, :, None],
                out=products[chunk],
            )
        return np.where(nodes >= 0, products[..., 0] * self.scales.take(nodes), -np.inf)

    def _explore(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        breadth: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until each query has expanded all of its top ``breadth`` nodes."""
        results = np.full((len(queries), breadth), -1, np.int32)
        nodes = results.copy()
        scores = np.full(results.shape, -np.inf)
        is_open = np.zeros(results.shape, bool)
        # The mask has one row per query. The first entry of each row is a sentinel for padding (-1).
        is_unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        stride = len(layer) + 1
        is_unvisited[::stride] = False
        active = np.arange(len(queries))
        frontier = entry_points[:, None].copy()
        num_expansions = breadth // _CANDIDATES_PER_EXPANSION + 1
        while len(active):
            for neighbours in frontier.transpose(1, 0, 2):
                mask_indices = neighbours + (active * stride + 1)[:, None]
                neighbours[:] = (neighbours + 1) * is_unvisited.take(mask_indices) - 1
                is_unvisited[mask_indices] = False
            frontier = np.sort(frontier.reshape(len(active), -1), axis=1)
            frontier = frontier[:, (frontier < 0).sum(axis=1).min() :]
            products = self._products(queries[active], frontier)
            merged = (
                np.hstack([scores, products]),
                np.hstack([nodes, frontier]),
                np.hstack([is_open, frontier >= 0]),
            )
            scores, nodes, is_open = _top_k(breadth, *merged, stable=False)
            if not (has_open := is_open.any(axis=1)).all():
                results[active[~has_open]] = nodes[~has_open]
                active = active[has_open]
                scores = scores[has_open]
                nodes = nodes[has_open]
                is_open = is_open[has_open]
            to_expand = (
                np.arange(len(active))[:, None],
                np.argsort(~is_open, axis=1, stable=True)[:, :num_expansions],
            )
            frontier = layer[nodes[to_expand]]
            frontier[~is_open[to_expand]] = -1
            is_open[to_expand] = False
        return results

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours, preferring those closer to the node than to any already selected, then by score."""
        scores = self._products(self.directions[nodes], candidates)
        scores, candidates = _top_k(
            max(k, (candidates >= 0).sum(axis=1).max()), scores, candidates
        )
        candidate_vectors = self.directions[candidates]
        node_vectors = self.directions[nodes, None]
        # A scale ratio outside the float32 range dominates every comparison anyway, so clip it.
        log_scale_ratios = np.clip(
            np.log2(self.scales[candidates]) - np.log2(self.scales[nodes, None]),
            -100,
            100,
        )
        similarities = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        similarities *= np.exp2(log_scale_ratios).astype(np.float32)[:, :, None]
        occludes = similarities > node_vectors @ candidate_vectors.transpose(0, 2, 1)
        is_selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return _top_k(k, is_selected.astype(np.int8), candidates)[1]

    def _insert(self, batch: np.ndarray, breadth: int) -> None:
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            max_degree = layer.shape[1]
            search_only = slice(len(new_nodes), None)
            entry_points[search_only] = self._explore(
                self.directions[batch[search_only]], entry_points[search_only], layer, 1
            )
            if not len(new_nodes):
                continue
            vectors = self.directions[new_nodes]
            candidates = self._explore(
                vectors, entry_points[: len(new_nodes)], layer, max(breadth, max_degree)
            )
            entry_points[: len(new_nodes)] = candidates[:, :1]
            # The batch is not in the graph yet, so each node also considers earlier nodes in the batch as candidates.
            earlier_nodes = np.where(new_nodes < new_nodes[:, None], new_nodes, -1)
            products = vectors @ vectors.T * self.scales[new_nodes]
            _, earlier_nodes = _top_k(
                max_degree,
                np.where(earlier_nodes >= 0, products, -np.inf),
                earlier_nodes,
            )
            layer[new_nodes] = self._diverse(
                new_nodes, np.hstack([candidates, earlier_nodes]), max_degree
            )
            self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, then prune each affected neighbour list to the maximum degree."""
        max_degree = layer.shape[1]
        sources = np.repeat(new_nodes, max_degree)
        targets = layer[new_nodes].reshape(-1)
        order = np.argsort(targets, kind="stable")[(targets < 0).sum() :]
        sources = sources[order]
        nodes, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        count_order = np.argsort(counts, kind="stable")
        chunk_ids = np.cumsum((max_degree + counts[count_order]) ** 2) // (
            _BATCH_SIZE * 4 * max_degree**2
        )
        for chunk in np.split(count_order, np.flatnonzero(np.diff(chunk_ids)) + 1):
            incoming = np.full((len(chunk), counts[chunk].max()), -1)
            incoming[np.arange(incoming.shape[1]) < counts[chunk, None]] = sources[
                concat_ranges(starts[chunk], counts[chunk])
            ]
            layer[nodes[chunk]] = self._diverse(
                nodes[chunk], np.hstack([layer[nodes[chunk]], incoming]), max_degree
            )
