"""A learned index from a character's number in a text to the byte at which it starts.

The starts of all characters, as a function of their number, are covered by straight lines that miss none of them by
more than a fixed error.  A line predicts a start in constant time; the stored difference corrects it exactly.
"""

from __future__ import annotations

import numpy as np

ERROR = 126  # so that differences fit one byte
SLICE = 1 << 20


class RankIndex:
    """The index of one text given as UTF-8 bytes; it takes one byte per character."""

    def __init__(self, data: bytes):
        firsts, starts, slopes, residuals, rank = [], [], [], [], 0
        array = np.frombuffer(data, np.uint8)
        for at in range(0, len(array), SLICE):
            piece = array[at:at + SLICE]
            offsets = at + np.flatnonzero((piece & 0xC0) != 0x80)
            done = 0
            while done < len(offsets):
                length, slope = _longest_line(offsets[done:])
                firsts.append(rank + done)
                starts.append(offsets[done])
                slopes.append(slope)
                predicted = offsets[done] + np.rint(slope * np.arange(length)).astype(np.int64)
                residuals.append((offsets[done:done + length] - predicted).astype(np.int8))
                done += length
            rank += len(offsets)
        self.size, self.end = rank, len(data)
        self.firsts, self.starts, self.slopes = np.array(firsts, np.int64), np.array(starts, np.int64), np.array(slopes)
        self.residuals = np.concatenate(residuals) if residuals else np.zeros(0, np.int8)

    def byte_offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Where the characters with these numbers start; the text's end for the number after the last."""
        ranks = np.asarray(ranks, np.int64)
        if not self.size:
            return np.zeros(len(ranks), np.int64)
        inside = np.minimum(ranks, self.size - 1)
        line = np.searchsorted(self.firsts, inside, side="right") - 1
        predicted = self.starts[line] + np.rint(self.slopes[line] * (inside - self.firsts[line])).astype(np.int64)
        return np.where(ranks < self.size, predicted + self.residuals[inside], self.end)


def _longest_line(offsets: np.ndarray) -> tuple[int, float]:
    """How many offsets, from the first on, one line through the first covers within the error, and its slope."""
    low, high, done, step = 0.0, np.inf, 1, 256
    while done < len(offsets):
        run = np.arange(done, min(done + step, len(offsets)))
        rise = offsets[run] - offsets[0]
        lows = np.maximum(low, np.maximum.accumulate((rise - ERROR) / run))
        highs = np.minimum(high, np.minimum.accumulate((rise + ERROR) / run))
        fits = int(np.searchsorted(lows > highs, True))  # lows only rise and highs only fall
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        done += fits
        if fits < len(run):
            break
        step *= 2
    return done, (low + high) / 2 if done > 1 else 1.0
