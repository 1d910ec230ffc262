"""Hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2016). Searches are batched so that numpy can vectorize
them. Nodes are inserted highest level first, so each upper layer is a snapshot of the graph taken
after that layer's last node was added. A search enters the top layer at the nearest node, found
with a single matrix product that costs about as much as a few hops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_MAX_QUERY_BATCH_SIZE = 512
_VISITED_BYTES = 32 << 20
_GATHERED_BYTES = 256 << 10
_UPPER_LAYER_BEAM_WIDTH = 4

# A beam entry packs a float32 distance, node id and expanded bit into a distance-sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class HnswGraph:
    """``layers`` holds adjacency tables, top layer first, each covering a prefix of ``vectors``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, top: int = 1024
    ) -> HnswGraph:
        """Build an index from already shuffled vectors, linking each new node to ``degree`` others.

        Each layer has ``1 / degree`` of the nodes below it, and the top layer has at most ``top``.
        """
        graph = cls(vectors.astype(np.float32), [])
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > max(top, degree):
            layer_sizes.append(layer_sizes[-1] // degree)
        links = np.full((len(vectors), 2 * degree), NO_NODE, np.int32)
        n_inserted = 1
        for size in reversed(layer_sizes):
            graph.layers.append(links)
            while n_inserted < size:
                stop = min(
                    size, n_inserted + min(n_inserted // 4 + 1, _MAX_QUERY_BATCH_SIZE)
                )
                graph._insert(np.arange(n_inserted, stop), degree, beam)
                n_inserted = stop
            graph.layers[-1] = links[:size].copy()
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query and their cosines, nearest first."""
        batch_size = int(
            np.clip(_VISITED_BYTES // len(self.vectors), 1, _MAX_QUERY_BATCH_SIZE)
        )
        results = np.empty((len(queries), beam), np.int64)
        visited = np.zeros(
            min(batch_size, len(queries)) * (len(self.vectors) + 1), bool
        )
        # While the top layer is being built, only its first node is guaranteed to be linked.
        entry_points = self.vectors[
            : len(self.layers[0]) if len(self.layers) > 1 else 1
        ]
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            cosines = batch @ entry_points.T
            entries = _pack(cosines.max(1), cosines.argmax(1))[:, None]
            for links in self.layers[1:-1]:
                entries = self._search_layer(
                    links, batch, entries, min(_UPPER_LAYER_BEAM_WIDTH, beam), visited
                )
            entries = self._search_layer(self.layers[-1], batch, entries, beam, visited)
            results[start : start + batch_size] = entries
        return _unpack(results)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the nearest unexpanded node until none remain.

        ``visited`` has a row of flags per query, with the first for NO_NODE. It is reset on return.
        """
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_ENTRY, _EMPTY_ENTRY, entries & ~1
        )
        row_offsets = np.arange(len(queries))[:, None] * (len(links) + 1) - NO_NODE
        indices_to_reset = [row_offsets + NO_NODE, row_offsets + _unpack(entries)[0]]
        visited[indices_to_reset[0]] = visited[indices_to_reset[1]] = True

        active = np.arange(len(queries))
        while len(active):
            current = beams[active]
            rows = np.arange(len(active))
            positions = (current & 1).argmin(1)
            neighbours = links[current[rows, positions] >> 1 & _NODE_MASK]
            current[rows, positions] |= 1
            candidates = _pack(self._cosines(queries[active], neighbours), neighbours)
            # A candidate that cannot enter the beam now never will, so it needs no visited flag.
            query_idx, neighbour_idx = np.nonzero(candidates < current[:, -1:])
            visited_idx = (
                row_offsets[active[query_idx], 0] + neighbours[query_idx, neighbour_idx]
            )
            seen = visited[visited_idx]
            candidates[query_idx[seen], neighbour_idx[seen]] = _EMPTY_ENTRY
            visited[visited_idx] = True
            indices_to_reset.append(visited_idx)
            changed = np.flatnonzero(np.bincount(query_idx[~seen]))
            current[changed] = np.sort(
                np.hstack([current[changed], candidates[changed]])
            )[:, :beam_width]
            beams[active] = current
            active = active[np.bitwise_and.reduce(current, 1) & 1 == 0]
        for visited_idx in indices_to_reset:
            visited[visited_idx] = False
        return beams

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to its row of nodes, in CPU-cache-sized blocks."""
        block_size = max(
            _GATHERED_BYTES // (nodes.shape[1] * self.vectors[0].nbytes), 1
        )
        cosines = np.empty((*nodes.shape, 1), np.float32)
        for start in range(0, len(nodes), block_size):
            span = slice(start, start + block_size)
            np.matmul(
                self.vectors.take(nodes[span], 0),
                queries[span, :, None],
                out=cosines[span],
            )
        return cosines[:, :, 0]

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        """Add nodes to the bottom layer with bidirectional links, possibly to each other."""
        links = self.layers[-1]
        vectors = self.vectors[nodes]
        nearest, cosines = self.search(vectors, beam)
        batch_entries = np.where(
            nodes[:, None] > nodes, _pack(vectors @ vectors.T, nodes), _EMPTY_ENTRY
        )
        candidates = np.hstack(
            [
                np.where(nearest == NO_NODE, _EMPTY_ENTRY, _pack(cosines, nearest)),
                batch_entries,
            ]
        )
        links[nodes, :degree] = selected = self._diverse(
            np.sort(candidates)[:, :beam], degree
        )

        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.lexsort((columns, selected[rows, columns]))
        sources = nodes[rows[order]]
        targets = selected[rows, columns][order]
        targets, group_starts, target_idx = np.unique(
            targets, return_index=True, return_inverse=True
        )
        ranks = np.arange(len(sources)) - group_starts[target_idx]
        for start_rank in range(0, ranks.max() + 1, degree):
            in_batch = (start_rank <= ranks) & (ranks < start_rank + degree)
            incoming = np.full((len(targets), degree), NO_NODE, np.int32)
            incoming[target_idx[in_batch], ranks[in_batch] - start_rank] = sources[
                in_batch
            ]
            self._add_links(targets, incoming)

    def _add_links(self, nodes: np.ndarray, incoming: np.ndarray) -> None:
        """Add neighbours to ``nodes`` and prune neighbour lists that exceed the maximum degree."""
        links = self.layers[-1]
        max_degree = links.shape[1]
        merged = -np.sort(-np.hstack([links[nodes], incoming]))
        links[nodes] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _MAX_QUERY_BATCH_SIZE):
            rows = overflow_rows[start : start + _MAX_QUERY_BATCH_SIZE]
            candidates = merged[rows][:, (merged[rows] != NO_NODE).any(0)]
            cosines = self._cosines(self.vectors[nodes[rows]], candidates)
            entries = np.sort(
                np.where(
                    candidates == NO_NODE, _EMPTY_ENTRY, _pack(cosines, candidates)
                )
            )
            links[nodes[rows]] = self._diverse(entries, max_degree)

    def _diverse(self, entries: np.ndarray, limit: int) -> np.ndarray:
        """Select up to ``limit`` neighbours, nearest first, skipping candidates that are closer to
        a selected neighbour than to the base node. This preserves links between clusters.
        """
        nodes, cosines = _unpack(entries)
        vectors = self.vectors.take(nodes, 0)
        keep_mask = vectors @ vectors.mT <= cosines[:, None, :]
        selected = np.full((len(nodes), limit), NO_NODE, np.int32)
        eligible = nodes != NO_NODE
        rows = np.arange(len(nodes))
        for rank in range(limit):
            positions = eligible.argmax(1)
            selected[:, rank] = np.where(
                eligible[rows, positions], nodes[rows, positions], NO_NODE
            )
            eligible &= keep_mask[rows, positions]
            eligible[rows, positions] = False
        return selected


def _pack(cosines: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_valid = entries != _EMPTY_ENTRY
    distances = np.where(
        is_valid, (entries >> 32).astype(np.int32).view(np.float32), np.inf
    )
    return np.where(is_valid, entries >> 1 & _NODE_MASK, NO_NODE), 2 - distances
