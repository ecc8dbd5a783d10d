"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Many queries walk the graph in step, so each step is a few array operations. Nodes
join in batches that double the graph: they look for neighbours among the nodes
already there and among each other.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 512


class Graph:
    """Layers of links over the rows of ``vectors`` (float32, unit length)."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors
        n = len(vectors)
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")
        self.entry = int(order[0])
        self.layers = [np.full((n, 2 * LINKS), -1, np.int32) for _ in range(height[order[0]] + 1)]
        done = 1
        while done < n:
            new = order[done:done + min(done, BATCH)]
            self._join(new, height[new], height[order[:done]].max())
            done += len(new)

    def _join(self, new: np.ndarray, height: np.ndarray, top: int) -> None:
        at = np.full((len(new), 1), self.entry)
        queries = self.vectors[new]
        for level in range(top, -1, -1):
            inside = np.flatnonzero(height >= level)
            ids, _ = self._beam(queries, at, level, BUILD_BEAM if len(inside) else 1)
            at = ids[:, :1]
            if not len(inside):
                continue
            fresh = new[inside]
            alike = self.vectors[fresh] @ self.vectors[fresh].T
            np.fill_diagonal(alike, -2)
            near = np.argsort(-alike, axis=1)[:, :LINKS]
            pool = np.concatenate([ids[inside], np.where(np.take_along_axis(alike, near, 1) > -2, fresh[near], -1)], axis=1)
            self.layers[level][fresh, :LINKS] = self._spread(fresh, pool, LINKS)
            self._link_back(fresh, level)

    def _link_back(self, fresh: np.ndarray, level: int) -> None:
        links = self.layers[level]
        source = np.repeat(fresh, LINKS)
        target = links[fresh, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        pool = np.full((len(nodes), max(count, default=0)), -1)
        pool[np.repeat(np.arange(len(nodes)), count), place] = source
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // BATCH + 1):
            if len(part):
                both = np.concatenate([links[nodes[part]], pool[part]], axis=1)
                links[nodes[part]] = self._spread(nodes[part], both, 2 * LINKS)

    def _spread(self, nodes: np.ndarray, pool: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours per node, those in new directions before the rest."""
        pool = np.sort(pool, axis=1)
        pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
        pool[pool == nodes[:, None]] = -1
        near = np.where(pool >= 0, np.einsum("nd,npd->np", self.vectors[nodes], self.vectors[pool]), -2)
        order = np.argsort(-near, axis=1, kind="stable")[:, :3 * LINKS]
        pool, near = np.take_along_axis(pool, order, 1), np.take_along_axis(near, order, 1)
        among = np.einsum("npd,nqd->npq", self.vectors[pool], self.vectors[pool])
        kept = np.zeros(pool.shape, bool)
        for i in range(pool.shape[1]):
            kept[:, i] = (pool[:, i] >= 0) & ~((among[:, i] > near[:, i, None]) & kept).any(axis=1)
        rank = np.where(kept, 0, np.where(pool >= 0, 1, 2)) * pool.shape[1] + np.arange(pool.shape[1])
        best = np.take_along_axis(pool, np.argsort(rank, axis=1)[:, :most], 1)
        out = np.full((len(nodes), most), -1)
        out[:, :best.shape[1]] = best
        return out

    def _beam(self, queries: np.ndarray, start: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes met from the start nodes, best first, and their cosines."""
        n, links = len(queries), self.layers[level]
        rows = np.arange(n)
        ids = np.full((n, width), -1)
        near = np.full((n, width), -2, np.float32)
        ids[:, :1] = start
        near[:, 0] = np.einsum("nd,nd->n", queries, self.vectors[start[:, 0]])
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[rows, start[:, 0]] = True
        open_ = ids >= 0
        while True:
            live = np.flatnonzero(open_.any(axis=1))
            if not len(live):
                return ids, near
            first = open_[live].argmax(axis=1)
            open_[live, first] = False
            new = links[ids[live, first]]
            new = np.where((new >= 0) & ~seen[live[:, None], new], new, -1)
            seen[live[:, None], np.where(new >= 0, new, ids[live, first][:, None])] = True
            cosine = np.where(new >= 0, np.einsum("nd,nld->nl", queries[live], self.vectors[new]), -2)
            all_near = np.concatenate([near[live], cosine], axis=1)
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            near[live] = np.take_along_axis(all_near, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], new], axis=1), order, 1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], new >= 0], axis=1), order, 1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes (-1: none) and cosines of the ``width`` nearest found, best first."""
        at = np.full((len(queries), 1), self.entry)
        for level in range(len(self.layers) - 1, 0, -1):
            at = self._beam(queries, at, level, 1)[0]
        return self._beam(queries, at, 0, width)
