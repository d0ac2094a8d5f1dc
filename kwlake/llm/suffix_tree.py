"""Suffix trees of integer sequences, and common extensions answered from them.

A tree is built online (Ukkonen). A tour of its nodes then places every leaf,
and the longest common beginning of two suffixes is the depth of their lowest
common ancestor: a range minimum over the tour, answered in constant time for
many pairs at once.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``symbols``, whose last one must stand nowhere else."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        parent, depth, first = self._build(symbols)
        self._tour(np.array(parent), np.array(depth), np.array(first))

    @staticmethod
    def _build(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
        """Parent, depth (in symbols) and first edge symbol of every node; node 0 is the root.

        Edges are not stored: the edge from ``node`` to a child below it spells
        ``symbols[at[child] + depth[node] : at[child] + depth[child]]``, where
        ``at`` is a place at which the child's path occurs.
        """
        size = len(symbols)
        width = max(symbols) + 1
        parent, depth, first, at, link = [0], [0], [-1], [0], [0]
        child: dict[int, int] = {}
        node = matched = 0  # the active point: a node and the symbols matched below it
        suffix = 0  # the longest suffix that has no leaf yet
        for end, symbol in enumerate(symbols):
            inner = 0  # the last node made or met in this phase, which waits for its suffix link
            while suffix <= end:
                edge = symbols[end - matched]
                below = child.get(node * width + edge) if matched else child.get(node * width + symbol)
                if below is None:
                    child[node * width + symbol] = len(parent)
                    parent.append(node)
                    depth.append(size - suffix)
                    first.append(symbol)
                    at.append(suffix)
                    link.append(0)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    length = depth[below] - depth[node]
                    if matched >= length:
                        node = below
                        matched -= length
                        continue
                    follows = symbols[at[below] + depth[node] + matched]
                    if follows == symbol:
                        if inner:
                            link[inner] = node
                        matched += 1
                        break
                    split = len(parent)
                    parent += (node, split)
                    depth += (depth[node] + matched, size - suffix)
                    first += (edge, symbol)
                    at += (at[below], suffix)
                    link += (0, 0)
                    child[node * width + edge] = split
                    child[split * width + follows] = below
                    child[split * width + symbol] = split + 1
                    parent[below] = split
                    first[below] = follows
                    if inner:
                        link[inner] = split
                    inner = split
                suffix += 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
        return parent, depth, first

    def _tour(self, parent: np.ndarray, depth: np.ndarray, first: np.ndarray) -> None:
        """Number the nodes in depth-first order, children by their first symbol."""
        count = len(parent)
        order = np.lexsort((-first[1:], parent[1:])) + 1
        bounds = np.searchsorted(parent[order], np.arange(count + 1)).tolist()
        children = order.tolist()
        tour, waiting = [], [0]
        while waiting:
            node = waiting.pop()
            tour.append(node)
            low, high = bounds[node], bounds[node + 1]
            if low < high:
                waiting += children[low:high]
        tour = np.array(tour)
        leaf = np.bincount(parent[1:], minlength=count)[tour] == 0
        self._place = np.empty(self.size, dtype=np.int64)
        self._place[self.size - depth[tour[leaf]]] = np.flatnonzero(leaf)
        # Between two leaves of the tour, the least depth of a node's parent is that of their lowest common ancestor.
        self._least = [depth[parent[tour]].astype(np.int32)]
        step = 1
        while 2 * step <= count:
            row = self._least[-1]
            self._least.append(np.minimum(row[:-step], row[step:]))
            step *= 2

    def ranks(self) -> np.ndarray:
        """The suffixes' places in sorted order, by where they start (with gaps)."""
        return self._place

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``left`` and ``right`` (never the same) share at their beginning."""
        a, b = self._place[left], self._place[right]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            found[rows] = np.minimum(self._least[k][low[rows]], self._least[k][high[rows] - (1 << int(k))])
        return found
