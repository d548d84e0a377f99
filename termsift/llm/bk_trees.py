"""BK-trees over 64-bit codes: a child hangs from its parent by an edge that is their Hamming distance.

A forest with one tree for each group of codes is built and searched level by level with whole arrays.
"""

from __future__ import annotations

import numpy as np

CELLS = 1 << 22  # pairs of codes looked at together


class Forest:
    """One tree for each run of equal ``groups``; ``codes`` differ within a group."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.codes, n = codes, len(codes)
        new = np.concatenate(([True], groups[1:] != groups[:-1])) if n else np.zeros(0, bool)
        first = np.flatnonzero(new)
        self.root = first[np.cumsum(new) - 1] if n else first
        self.sizes = np.diff(np.append(first, n))[np.cumsum(new) - 1] if n else first
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        waiting = np.flatnonzero(~new)
        above = self.root[waiting]
        while len(waiting):  # each code moves down to the child at its own distance, or becomes that child
            distance = np.bitwise_count(codes[waiting] ^ codes[above]).astype(np.int64)
            _, taken, place = np.unique(above * 65 + distance, return_index=True, return_inverse=True)
            parent[waiting[taken]], edge[waiting[taken]] = above[taken], distance[taken]
            above = waiting[taken][place]
            stays = above != waiting
            waiting, above = waiting[stays], above[stays]
        # Children in order of parent and edge: those within a range of edges lie together.
        self.children = np.flatnonzero(parent >= 0)
        keys = parent[self.children] * 65 + edge[self.children]
        order = np.argsort(keys)
        self.children, self.keys = self.children[order], keys[order]

    def pairs_within(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs of a group whose codes differ in at most ``radius`` bits, the smaller place first."""
        found = [np.zeros((2, 0), np.int64)]
        block = np.cumsum(self.sizes) // CELLS
        for queries in np.split(np.arange(len(self.codes)), np.flatnonzero(np.diff(block)) + 1):
            nodes = self.root[queries]
            while len(queries):
                distance = np.bitwise_count(self.codes[queries] ^ self.codes[nodes]).astype(np.int64)
                near = (distance <= radius) & (queries < nodes)
                found.append(np.stack([queries[near], nodes[near]]))
                low = np.searchsorted(self.keys, nodes * 65 + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.keys, nodes * 65 + np.minimum(distance + radius, 64), side="right") - low
                queries = np.repeat(queries, count)
                nodes = self.children[np.arange(len(queries)) + np.repeat(low - np.cumsum(count) + count, count)]
        a, b = np.concatenate(found, axis=1)
        return a, b


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same places as the links ``a``-``b`` do, at most one for each place."""
    places, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(places))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            linked = np.flatnonzero(label != np.arange(len(places)))
            return places[label[linked]], places[linked]
        label = new
