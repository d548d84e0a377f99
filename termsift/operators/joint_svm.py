"""Many linear SVMs over one training matrix, fitted together.

One-vs-rest needs a binary model per category, and a tuning search hundreds of them on the same rows.  MLlib fits one
model at a time.  Here every pass over the data computes the loss and gradient of all models at once.  Each model takes
the very steps of MLlib's ``LinearSVC``, so it ends with the same weights, also where ``max_iter`` stops it early.

The objective is mean hinge loss on features scaled to unit deviation and centred, plus an L2 penalty, which
``standardization`` applies to the scaled weights or else to the original ones; the intercept is free.  The solver is
L-BFGS, in which no weight changes its sign within a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

MEMORY = 10
BLOCK_ROWS = 2048
TASK_BLOCKS = 1, 256  # a task has at least and at most about so many
PIECE = 64  # entries of a row or column that are summed in one piece
LOOK_BACK = 20  # a fit ends when the objective has hardly fallen over so many steps
TRIES = 20  # lengths that a line search tries
AHEAD = 3  # later tries evaluated at once, for each that a search has behind it


def blocks(matrix: DataFrame) -> RDD:
    """Rows ``(label, features)`` as sparse blocks, see ``_packed``.

    A solver passes over them a hundred times, and every task sends the sums of all models.  So the blocks are dealt
    evenly to as many tasks as run at once; small matrices stay in fewer, which leaves room for other fits at the same
    time.
    """

    def pack(rows: Iterator) -> Iterator[tuple]:
        held = []
        for row in rows:
            held.append(row)
            if len(held) == BLOCK_ROWS:
                yield _packed(held)
                held = []
        if held:
            yield _packed(held)

    packed = matrix.select("label", "features").rdd.mapPartitions(pack).persist(StorageLevel.MEMORY_AND_DISK)
    count, (least, most) = packed.count(), TASK_BLOCKS
    tasks = max(1, min(-(-count // least), packed.context.defaultParallelism), -(-count // most))
    if packed.getNumPartitions() == tasks:
        return packed
    dealt = packed.zipWithIndex().map(lambda b: (b[1], b[0])).partitionBy(tasks).values().persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    packed.unpersist()
    return dealt


def _packed(rows: list) -> tuple:
    """``(labels, entries by row, columns that occur, entries by column)``, both kinds of entries as ``_runs``.

    Every row ends with a 1 for the intercept, in the column after the last feature.
    """
    vectors = [r.features for r in rows]
    columns = np.concatenate([np.append(v.indices if hasattr(v, "indices") else np.arange(v.size), v.size) for v in vectors])
    values = np.concatenate([np.append(v.values, 1.0) for v in vectors])
    sizes = np.array([len(v.values) + 1 for v in vectors])
    order = np.argsort(columns, kind="stable")
    found, firsts = np.unique(columns[order], return_index=True)
    row = np.repeat(np.arange(len(rows)), sizes)
    return (np.array([r.label for r in rows], np.int32), _runs(columns, values, np.cumsum(sizes) - sizes),
            found, _runs(row[order], values[order], firsts))


def _runs(source: np.ndarray, values: np.ndarray, firsts: np.ndarray) -> tuple:
    """Runs of entries, the first of each at ``firsts``, laid out so that ``_run_sums`` needs few and long operations.

    Runs are cut into pieces of at most ``PIECE`` entries, longest first.  A layer holds the n-th entry of every piece
    that has one.  Returns ``(layers, where each piece is, first piece of each run)``.
    """
    sizes = np.diff(firsts, append=len(source))
    pieces = -(-sizes // PIECE)
    first_piece = np.cumsum(pieces) - pieces
    within = (np.arange(pieces.sum()) - np.repeat(first_piece, pieces)) * PIECE
    starts, lengths = np.repeat(firsts, pieces) + within, np.minimum(PIECE, np.repeat(sizes, pieces) - within)
    longest = np.argsort(-lengths, kind="stable")
    layers = []
    for n in range(lengths.max()):
        at = starts[longest[:np.count_nonzero(lengths > n)]] + n
        layers.append((source[at].astype(np.int32), values[at]))
    return layers, np.argsort(longest), first_piece


def _run_sums(runs: tuple, table: np.ndarray) -> np.ndarray:
    """``[run, model]``: the sum of each entry's value times its source's row of ``table``."""
    layers, place, first_piece = runs
    total = np.zeros((len(place), table.shape[1]))
    space = np.empty_like(total)
    for source, values in layers:
        part = space[:len(source)]
        np.take(table, source, axis=0, out=part, mode="clip")  # other modes copy once more
        part *= values[:, None]
        total[:len(source)] += part
    return np.add.reduceat(total[place], first_piece)


def _margins(block: tuple, weights: np.ndarray) -> np.ndarray:
    """``[row, model]`` for ``weights[column, model]``."""
    return _run_sums(block[1], weights)


def _add_by_column(block: tuple, shares: np.ndarray, out: np.ndarray) -> None:
    """Add each row's ``shares[row, model]`` times its values to ``out[column, model]``."""
    out[block[2]] += _run_sums(block[3], shares)


def _sums(data: RDD, add, *shapes: tuple) -> list[np.ndarray]:
    """Arrays of these ``shapes`` to which ``add(block, *arrays)`` has added every block; each task sends one set."""

    def partition(found: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
        total = [np.zeros(shape) for shape in shapes]
        for block in found:
            add(block, *total)
        yield total

    return data.mapPartitions(partition).reduce(lambda p, q: [a + b for a, b in zip(p, q)])


@dataclass
class JointModels:
    """``weights[s, c]`` scores category ``c`` under ``settings[s]``; the last column is the intercept."""

    weights: np.ndarray
    settings: list[tuple[float, bool, int]]

    def confusion(self, data: RDD, categories: int) -> np.ndarray:
        """Counts ``[setting, true category, predicted category]``; label ``categories`` stands for unknown ones."""
        settings = len(self.weights)
        shared = data.context.broadcast(self.weights)

        def count(block: tuple, out: np.ndarray) -> None:
            for s, w in enumerate(shared.value):
                np.add.at(out[s], (block[0], _margins(block, np.ascontiguousarray(w.T)).argmax(1)), 1)

        return _sums(data, count, (settings, categories + 1, categories))[0].astype(np.int64)


def fit_joint(data: RDD, width: int, categories: int, settings: list[tuple[float, bool, int]],
              tolerance: float = 1e-6) -> JointModels:
    """One-vs-rest models of every ``(reg_param, standardization, max_iter)``.

    Settings that differ only in ``max_iter`` are one fit, read off after fewer steps.
    """
    kinds = sorted({(reg, std) for reg, std, _ in settings})
    last = np.repeat([max(it for reg, std, it in settings if (reg, std) == kind) for kind in kinds], categories)
    models = len(last)

    def moments(block: tuple, total: np.ndarray, squares: np.ndarray) -> None:
        for columns, values in block[1][0]:
            total += np.bincount(columns, values, width + 1)
            squares += np.bincount(columns, values ** 2, width + 1)

    total, squares = _sums(data, moments, (width + 1,), (width + 1,))
    n = total[-1]
    deviation = np.sqrt(np.maximum(0, squares - total ** 2 / n) / max(1, n - 1))[:-1]
    scale = np.append(np.divide(1, deviation, out=np.zeros(width), where=deviation > 0), 1)
    centre = (total / n * scale)[:-1]
    penalty = np.repeat([reg * (np.ones(width + 1) if std else scale ** 2) for reg, std in kinds], categories, axis=0)
    penalty[:, -1] = 0

    def original(w: np.ndarray) -> np.ndarray:
        """The weights for features that are neither scaled nor centred."""
        return np.column_stack([w[:, :-1] * scale[:-1], w[:, -1] - w[:, :-1] @ centre])

    def evaluate(at: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Objectives and gradients of the models ``at`` with weights ``w``."""
        shared = data.context.broadcast(np.ascontiguousarray(original(w).T))
        category = at % categories

        def gradient(block: tuple, loss: np.ndarray, slope: np.ndarray) -> None:
            sign = np.where(block[0][:, None] == category, 1.0, -1.0)
            short = np.maximum(0, 1 - sign * _margins(block, shared.value))
            loss += short.sum(0)
            _add_by_column(block, -sign * (short > 0), slope)

        loss, slope = _sums(data, gradient, (len(at),), (width + 1, len(at)))
        shared.destroy()
        slope = slope.T / n
        slope[:, :-1] = slope[:, :-1] * scale[:-1] - slope[:, -1:] * centre
        return loss / n + (penalty[at] * w * w).sum(1) / 2, slope + penalty[at] * w

    w = np.zeros((models, width + 1))
    value, slope = evaluate(np.arange(models), w)
    first_value, recent = value.copy(), np.tile(value, (LOOK_BACK, 1))
    moved, turned = np.zeros((2, MEMORY, models, width + 1))
    curve = np.zeros((MEMORY, models))
    direction, along, length = np.zeros_like(w), np.zeros(models), np.zeros(models)
    changes = np.ones((2, models))  # the last changes of length in a search, newest first
    done, tries = np.zeros((2, models), int)
    failed, open_ = np.zeros(models, bool), last > 0
    stopped = {it: np.zeros_like(w) for _, _, it in settings}  # the weights after so many steps

    def aim(at: np.ndarray) -> None:
        """Give the models ``at`` their next direction and the length to try first."""
        newton = _newton(slope[at], [(moved[k, at], turned[k, at], curve[k, at]) for k in range(MEMORY)])
        direction[at] = np.where(newton * slope[at] < 0, newton, 0)
        along[at] = _dot(direction[at], slope[at])
        length[at] = np.where(done[at] > 0, 0.5, 0.05 / np.maximum(np.linalg.norm(slope[at], axis=1), 1e-300))
        tries[at], changes[:, at] = 1, 1

    def judge(at: np.ndarray, there: np.ndarray, new_value: np.ndarray, new_slope: np.ndarray) -> None:
        """Take the points ``there`` as the next steps of the models ``at``, or change the lengths to try."""
        rise = _dot(new_slope, direction[at])
        shrink = np.where(done[at] > 0, 0.5, 0.1)
        change = np.select([new_value > value[at] + 1e-4 * length[at] * along[at], rise < 0.9 * along[at], rise > -0.9 * along[at]],
                           [shrink, 2.1, shrink], 1.0)
        out = (length[at] * change < 1e-10) | (length[at] * change > 1e10)
        lost = (change != 1) & out
        good = (change == 1) | ~out & (tries[at] == TRIES - 1)
        again = at[~good & ~lost]
        length[again] *= change[~good & ~lost]
        changes[:, again] = change[~good & ~lost], changes[0, again]
        tries[again] += 1
        # A search without result starts anew from the plain gradient; the second in a row ends the fit.
        open_[at[lost & failed[at]]] = False
        retry = at[lost & ~failed[at]]
        failed[retry], curve[:, retry] = True, 0

        better, there, new_value, new_slope = at[good], there[good], new_value[good], new_slope[good]
        failed[better] = False
        for kept, newest in ((moved, there - w[better]), (turned, new_slope - slope[better]), (recent, new_value)):
            kept[1:, better] = kept[:-1, better]
            kept[0, better] = newest
        bend = _dot(moved[0, better], turned[0, better])
        curve[1:, better] = np.where(bend > 0, curve[:-1, better], 0)
        curve[0, better] = np.divide(1, bend, out=np.zeros(len(bend)), where=bend > 0)
        w[better], value[better], slope[better] = there, new_value, new_slope
        done[better] += 1
        for it, kept in stopped.items():
            reached = better[done[better] == it]
            kept[reached] = w[reached]
        flat = recent[:, better].max(0) - new_value <= tolerance * first_value[better]
        level = np.linalg.norm(new_slope, axis=1) <= np.maximum(tolerance * new_value, 1e-8)
        open_[better[flat | level | (done[better] >= last[better])]] = False
        aim(np.concatenate([retry, better[open_[better]]]))

    aim(np.flatnonzero(open_))
    while open_.any():
        at, number, size = _next_tries(np.flatnonzero(open_), tries, length, changes)  # models that are done cost nothing more
        there = w[at] + size[:, None] * direction[at]
        there[np.sign(there) != np.where(w[at] != 0, np.sign(w[at]), -np.sign(slope[at]))] = 0
        new_value, new_slope = evaluate(at, there)
        first_number = tries[at]
        for ahead in range((number - first_number).max() + 1):
            came = (number == first_number + ahead) & (tries[at] == number) & (length[at] == size)
            judge(at[came], there[came], new_value[came], new_slope[came])
    for it, kept in stopped.items():
        kept[done < it] = w[done < it]
    first = {kind: k * categories for k, kind in enumerate(kinds)}
    return JointModels(np.array([original(stopped[it][first[reg, std]:first[reg, std] + categories])
                                 for reg, std, it in settings]), settings)


def _next_tries(at: np.ndarray, tries: np.ndarray, length: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(model, number of the try, length)`` of the tries that one pass over the data evaluates, those due now and later ones.

    Most searches end with their first try.  The others often take many, which go on in one direction or, around a kink of
    the objective, back and forth.  The longer a search lasts, the more of these are evaluated ahead of their turn.
    """
    ahead = np.minimum(np.maximum(1, AHEAD * (tries[at] - 1)), TRIES - tries[at])
    last, before = changes[:, at]
    other = np.where(before == 1, last, before)
    steps = [length[at]]
    for k in range(1, ahead.max()):
        steps.append(steps[-1] * (other if k % 2 else last))
    which, k = np.nonzero(np.arange(len(steps)) < ahead[:, None])
    return at[which], tries[at][which] + k, np.array(steps)[k, which]


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _newton(slope: np.ndarray, moves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """L-BFGS directions of all models from their last moves, newest first; those with zero curvature are skipped."""
    q, shares = slope.copy(), []
    for s, y, c in moves:
        shares.append(c * _dot(s, q))
        q -= shares[-1][:, None] * y
    _, y, c = moves[0]
    length = _dot(y, y) * c
    q *= np.divide(1, length, out=np.ones(len(q)), where=length > 0)[:, None]
    for (s, y, c), share in zip(moves[::-1], shares[::-1]):
        q += (share - c * _dot(y, q))[:, None] * s
    return -q


def weighted_f1(confusion: np.ndarray) -> float:
    """F1 of each true category, weighted by its rows; ``confusion`` is ``[true, predicted]``."""
    true, hits = confusion.sum(1), np.append(np.diagonal(confusion), 0)[:len(confusion)]
    predicted = np.append(confusion.sum(0), np.zeros(len(confusion) - confusion.shape[1]))
    return float((2 * hits / np.maximum(true + predicted, 1) * true).sum() / max(1, true.sum()))
