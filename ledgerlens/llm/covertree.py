"""Cover trees over whole-numbered points that assign whole subtrees to a nearest entry.

The points below a node are consecutive, and running sums over them give the
sum of any subtree in one step.  A node's children reach half its radius, and
their centres are further apart than that.  All numbers are whole and small
enough for double precision to hold squared distances exactly.
"""

from __future__ import annotations

import numpy as np

#: Points that a node may hold without being divided.
LEAF = 16
#: Slack for the rounding of square roots; nodes this close to a tie are searched further.
SLACK = 1e-6


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between rows of the same number."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def _squares_to_all(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)[:, None] - 2 * (points @ entries.T) + np.einsum("ij,ij->i", entries, entries)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of some ranges, one range after the other."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class CoverTree:
    """A tree over the rows of an array."""

    def __init__(self, points: np.ndarray) -> None:
        points = points.astype(np.float64)
        self._order = np.arange(len(points))
        level = np.array([0]), np.array([len(points)]), np.array([0])
        levels, base = [], 0
        while len(level[0]):
            start, end, centre = level
            sizes = end - start
            member = _ranges(start, end)
            group = np.repeat(np.arange(len(start)), sizes)
            far = np.maximum.reduceat(_squares(points[self._order[member]], points[centre][group]), np.cumsum(sizes) - sizes)
            divided = (far > 0) & (sizes > LEAF)
            inner = divided[group]
            level = self._divide(points, member[inner], group[inner], far / 4)
            # Children stand one level below in the order of their points.
            base += len(start)
            first, last = (base + np.searchsorted(level[0], edge) for edge in (start, end))
            levels.append((start, end, centre, np.sqrt(far), np.where(divided, first, -1), np.where(divided, last, -1)))
        self._start, self._end, self._centre, self._radius, self._first, self._last = (np.concatenate(column) for column in zip(*levels))
        self._points = points[self._order]
        # From here on, centres are found among the ordered points.
        place = np.empty(len(points), np.int64)
        place[self._order] = np.arange(len(points))
        self._centre = place[self._centre]

    def __getstate__(self) -> dict:
        """The tree in the smallest types that hold it."""
        small = lambda values: values.astype(np.result_type(*map(np.min_scalar_type, (values.min(), values.max()))))
        return {name: value.astype(np.float64) if name == "_radius" else small(value.astype(np.int64)) for name, value in self.__dict__.items()}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update({name: value.astype(np.float64 if name in ("_radius", "_points") else np.int64) for name, value in state.items()})

    def _divide(self, points: np.ndarray, member: np.ndarray, group: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
        """Children of some nodes, whose points are put in the order of the children."""
        child = np.empty(len(member), np.int64)
        centres, left, rows = [np.zeros(0, np.int64)], np.arange(len(member)), self._order[member]
        number, reach = 0, reach[group]
        while len(left):
            # Each node's first uncovered point becomes a centre and takes what it reaches.
            head = np.append(True, group[left[1:]] != group[left[:-1]])
            centre = rows[left[head]]
            nearest = np.cumsum(head) - 1
            near = _squares(points[rows[left]], points[centre][nearest]) <= reach[left]
            child[left[near]] = number + nearest[near]
            number += len(centre)
            centres.append(centre)
            left = left[~near]
        order = np.lexsort([child, group])
        self._order[member] = rows[order]
        begins = np.flatnonzero(np.diff(child[order], prepend=-1))
        sizes = np.diff(np.append(begins, len(member)))
        return member[begins], member[begins] + sizes, np.concatenate(centres)[child[order[begins]]]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and nearest entry of stretches that cover all ordered points; ties go to the first entry."""
        nodes, found = np.array([0]), []
        while len(nodes):
            squares = _squares_to_all(self._points[self._centre[nodes]], entries)
            best = squares.argmin(axis=1)
            one = np.sqrt(squares[np.arange(len(nodes)), best])
            squares[np.arange(len(nodes)), best] = np.inf
            margin = np.sqrt(squares.min(axis=1)) - one
            whole = (margin * (1 - SLACK) > 2 * self._radius[nodes] + SLACK) | (self._radius[nodes] == 0)
            found.append((self._start[nodes[whole]], self._end[nodes[whole]], best[whole]))
            nodes = nodes[~whole]
            inner = self._first[nodes] >= 0
            at = _ranges(self._start[nodes[~inner]], self._end[nodes[~inner]])
            found.append((at, at + 1, _squares_to_all(self._points[at], entries).argmin(axis=1)))
            nodes = _ranges(self._first[nodes[inner]], self._last[nodes[inner]])
        return tuple(np.concatenate(column) for column in zip(*found))

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        start, end, entry = self.nearest(entries.astype(np.float64))
        sums = np.concatenate([np.zeros((1, entries.shape[1]), np.int64), np.cumsum(self._points.astype(np.int64), axis=0)])
        found = np.zeros_like(entries)
        np.add.at(found, entry, sums[end] - sums[start])
        return found, np.bincount(entry, end - start, len(entries)).astype(np.int64)

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and squared distance to it, in the order the tree was given."""
        start, end, entry = self.nearest(entries.astype(np.float64))
        by_place = np.argsort(start)
        entry = np.repeat(entry[by_place], (end - start)[by_place])
        codes, squares = np.empty(len(entry), np.int64), np.empty(len(entry), np.int64)
        codes[self._order], squares[self._order] = entry, _squares(self._points, entries[entry])
        return codes, squares
