"""Language identification for texts that may mix languages.

Scripts narrow a word's candidate languages, character trigrams score it in each, and Viterbi decoding with a
penalty for switching turns the word scores into spans of one language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.samples import bounded_sample

BUCKETS = 1 << 15
#: First code points of script ranges, in order; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32400, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its script number plus one if it is a letter, else 0; and its lower-case form."""
    starts = [start for start, _ in SCRIPTS] + [0x110000]
    scripts = np.zeros(0x110000, dtype=np.uint8)
    for k, (start, name) in enumerate(SCRIPTS):
        scripts[start:starts[k + 1]] = SCRIPT_NAMES.index(name) + 1
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        letter = chr(c)
        if not letter.isalpha():
            scripts[c] = 0
        elif len(small := letter.lower()) == 1:
            lower[c] = ord(small)
    return scripts, lower


def words_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: their starts and ends (in characters), script numbers, and a trigram bucket per character.

    The trigram of a character is the character with its neighbours, the word's edges counting as spaces.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    letter_scripts, lower = _letters()
    scripts = letter_scripts[points]
    inside = np.concatenate(([False], scripts > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    padded = np.zeros(len(points) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(scripts > 0, lower[points], 0)
    grams = padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77) ^ padded[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    return starts, ends, scripts[starts], grams


@dataclass
class LanguageModel:
    """Trigram log-probabilities and the scripts seen per language.

    ``switch_penalty`` is what changing the language between two words costs, in nats.
    """

    languages: list[str]
    grams: np.ndarray  # (BUCKETS, languages)
    scripts: np.ndarray  # (script numbers, languages), 0 where seen, else a large penalty
    switch_penalty: float = 8.0
    max_cells: int = field(default=8_000_000, repr=False)

    def word_scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts, word ends, and each word's log-probability per language."""
        starts, ends, scripts, grams = words_of(text)
        if not len(starts):
            return starts, ends, np.zeros((0, len(self.languages)), np.float32)
        # Between two words' starts lie the word and characters without a score.
        scored = self.grams[grams]
        scored[_outside(starts, ends, len(grams))] = 0
        scores = np.add.reduceat(scored, starts) + self.scripts[scripts]
        return starts, ends, scores - scores.max(1, keepdims=True)

    def decode(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The best language path of each text, for many texts at once."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(scores)
        order = sorted(range(len(scores)), key=lambda k: -len(scores[k]))
        at = 0
        while at < len(order) and len(scores[order[at]]):
            longest = len(scores[order[at]])
            group = order[at:at + max(1, self.max_cells // (longest * len(self.languages)))]
            at += len(group)
            for k, path in zip(group, self._decode_group([scores[k] for k in group])):
                out[k] = path
        return out

    def _decode_group(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi over texts sorted by falling length: step t advances all texts that have a word t."""
        lengths = np.array([len(s) for s in scores])
        steps, n = lengths[0], len(self.languages)
        if not steps:
            return [np.zeros(0, np.int64) for _ in scores]
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")
        offset = np.concatenate(([0], np.cumsum(active)))
        stacked = np.empty((offset[-1], n), np.float32)
        for k, s in enumerate(scores):
            stacked[offset[:len(s)] + k] = s
        switched = np.zeros((offset[-1], n), bool)
        best = np.zeros(offset[-1], np.int32)
        total = np.zeros((len(scores), n), np.float32)
        for t in range(steps):
            a, rows = active[t], slice(offset[t], offset[t + 1])
            now = total[:a]
            top = now.argmax(1)
            change = now[np.arange(a), top][:, None] - self.switch_penalty
            switched[rows] = change > now
            best[rows] = top
            total[:a] = np.maximum(now, change) + stacked[rows]
        state = total.argmax(1)
        states = np.empty(offset[-1], np.int64)
        for t in range(steps - 1, -1, -1):
            a, rows = active[t], slice(offset[t], offset[t + 1])
            states[rows] = state[:a]
            came = switched[rows][np.arange(a), state[:a]]
            state[:a] = np.where(came, best[rows], state[:a])
        return [states[offset[:length] + k] for k, length in enumerate(lengths)]


def _outside(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Positions of ``range(n)`` in no ``[start, end)``."""
    marks = np.zeros(n + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    return np.cumsum(marks[:-1]) == 0


def train(docs: DataFrame, labels: DataFrame, docs_per_language: int = 1500) -> LanguageModel:
    """Learn from at most ``docs_per_language`` whole texts of each language.

    ``labels`` has ``doc_id`` and ``lang``; null languages are left out.  Counts are summed by Spark: the driver
    gets at most one number per language and trigram bucket.
    """
    sample = bounded_sample(docs, labels.select("doc_id", "lang").filter("lang is not null"), docs_per_language,
                            per=F.col("lang")).repartition("doc_id")
    known = len(SCRIPT_NAMES) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                starts, ends, scripts, grams = words_of(text)
                sums = totals.setdefault(lang, np.zeros(BUCKETS + known, np.int64))
                inside = grams[~_outside(starts, ends, len(grams))]
                sums[:BUCKETS] += np.bincount(inside, minlength=BUCKETS)
                sums[BUCKETS:] += np.bincount(scripts, minlength=known)
        for lang, sums in totals.items():
            at = np.flatnonzero(sums)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                   pa.array(sums[at], pa.int64())], names=["lang", "bucket", "n"])

    rows = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(rows["lang"]))
    table = np.zeros((BUCKETS + known, len(languages)))
    table[rows["bucket"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    grams = table[:BUCKETS] + 0.5
    scripts = table[BUCKETS:]
    rare = scripts < 0.001 * np.maximum(scripts.sum(0), 1)
    # A script that no language uses says nothing, so it excludes none.
    excluded = np.where(rare & ~rare.all(1, keepdims=True), -50.0, 0.0)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), excluded.astype(np.float32))


SPAN_SCHEMA = "doc_id long, lang string, score double, spans array<struct<start:int,end:int,lang:string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language spans of every whole text, its main language, and that language's share of the letters.

    One pass without a shuffle.  ``spans`` hold character offsets.  A null text, one without letters, and every
    text when no language was learned get ``und``, score 0 and no spans; repeated rows are treated alike; an empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                langs, shares, spans = [], [], []
                words = ([model.word_scores(t.as_py()) for t in part.column("text")] if model.languages
                         else [(np.zeros(0),) * 3] * part.num_rows)
                paths = model.decode([w[2] for w in words])
                for (starts, ends, _), path in zip(words, paths):
                    if not len(path):
                        langs.append("und"), shares.append(0.0), spans.append([])
                        continue
                    letters = np.bincount(path, ends - starts, minlength=len(model.languages))
                    langs.append(model.languages[letters.argmax()])
                    shares.append(float(letters.max() / letters.sum()))
                    cut = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)]))
                    spans.append([{"start": int(starts[a]), "end": int(ends[b - 1]), "lang": model.languages[path[a]]}
                                  for a, b in zip(cut[:-1], cut[1:])])
                yield pa.record_batch([part.column("doc_id"), pa.array(langs, pa.string()), pa.array(shares, pa.float64()),
                                       pa.array(spans, _SPANS)], names=["doc_id", "lang", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPAN_SCHEMA)
