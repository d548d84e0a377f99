"""Cover trees over integer vectors, for finding every vector's nearest entry of a codebook.

The children of a node cover its vectors by balls of half its radius around centres further apart than that.  A ball
that lies nearer to one entry than to any other is assigned as a whole; only undecided balls are looked into.
"""

from __future__ import annotations

import numpy as np

LEAF = 16  # balls of so few vectors aren't divided


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and those of ``b``, for whole numbers."""
    peak = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    kind = np.float64 if 4 * a.shape[1] * peak ** 2 < 1 << 53 else np.int64  # floats multiply faster
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class CoverTree:
    """The tree of one block of vectors.  Every ball is a range of ``points`` and starts with its centre."""

    def __init__(self, points: np.ndarray):
        order = np.arange(len(points))
        balls = [(0, len(points), _distance(points, points[0]).max())] if len(points) else []
        children = []
        for start, end, radius in balls:  # grows while it is read, so the children of a ball lie together
            first = len(balls)
            if radius > 0 and end - start > LEAF:
                left, found = order[start:end], []
                while len(left):
                    distance = _distance(points[left], points[left[0]])
                    inside = distance <= radius / 2
                    found.append(left[inside])
                    balls.append((start, start + len(found[-1]), distance[inside].max()))
                    start, left = start + len(found[-1]), left[~inside]
                order[end - sum(map(len, found)):end] = np.concatenate(found)
            children.append((first, len(balls)))
        self.order, self.points = order, points[order]
        self.start, self.end = (np.array([b[k] for b in balls], np.int64) for k in (0, 1))
        self.radius = np.array([b[2] for b in balls], np.float64)
        self.children = np.array(children, np.int64).reshape(-1, 2)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest of ``entries`` for each of ``points``, ties to the first, with each entry's sum and count."""
        codes = np.zeros(len(self.points), np.int64)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        below = np.concatenate((np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)))
        undecided, balls = [np.zeros(0, np.int64)], np.arange(min(1, len(self.start)))
        while len(balls):
            start, end, radius = self.start[balls], self.end[balls], self.radius[balls]
            squared = squared_distances(self.points[start], entries)
            nearest = squared.argmin(axis=1)
            two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2]) if len(entries) > 1 else np.array([[0, np.inf]])
            # A little is left for rounding; equal vectors need none, as the centre's own distances are exact.
            whole = (two[:, 0] + 2 * radius < two[:, 1] * (1 - 1e-9)) | (radius == 0)
            np.add.at(sums, nearest[whole], below[end[whole]] - below[start[whole]])
            np.add.at(counts, nearest[whole], end[whole] - start[whole])
            codes[_ranges(start[whole], end[whole])] = np.repeat(nearest[whole], (end - start)[whole])
            first, last = self.children[balls[~whole]].T
            leaves = balls[~whole][first == last]
            undecided.append(_ranges(self.start[leaves], self.end[leaves]))
            balls = _ranges(first, last)
        single = np.concatenate(undecided)
        codes[single] = squared_distances(self.points[single], entries).argmin(axis=1)
        np.add.at(sums, codes[single], self.points[single])
        np.add.at(counts, codes[single], 1)
        return codes, sums, counts


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
