"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag is labelled.  Each passage is encoded, a gated attention layer
learned from the document labels weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm import hashing
from termsift.llm.samples import bounded_sample

PASSAGE_BYTES = 512
LAGS = (1, 2, 3, 5, 8, 13)
#: Byte classes whose share of a passage is a feature.
BYTE_CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".!?",
                ",;:'\"()-", "|", "#*$%&", "<>{}[]=/\\_@+~^`"]

_CLASS = np.full(256, len(BYTE_CLASSES), dtype=np.int64)
for _at, _members in enumerate(BYTE_CLASSES):
    _CLASS[np.frombuffer(_members.encode(), np.uint8)] = _at
FEATURES = len(BYTE_CLASSES) + 1 + len(LAGS) + 2


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of PASSAGE_BYTES bytes; an empty text is one passage of zeros.

    Features are the shares of byte classes, how often a word equals the word some places earlier, the mean word
    length and how full the passage is.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    classes = len(BYTE_CLASSES) + 1
    out = np.zeros((n, FEATURES), dtype=np.float32)
    if not len(data):
        return out
    cells = np.arange(len(data)) // PASSAGE_BYTES * classes + _CLASS[data]
    counts = np.bincount(cells, minlength=n * classes).reshape(n, classes)
    size = counts.sum(1)
    out[:, :classes] = counts / size[:, None]
    starts, ends = hashing.words(data)
    if len(starts):
        words = hashing.Prefixes(data).hashes(starts, ends)
        passage = starts // PASSAGE_BYTES
        per = np.maximum(np.bincount(passage, minlength=n), 1)
        for k, lag in enumerate(LAGS):
            same = passage[lag:][words[lag:] == words[:-lag]]
            out[:, classes + k] = np.bincount(same, minlength=n) / per
        out[:, -2] = np.bincount(passage, ends - starts, minlength=n) / per / 10
    out[:, -1] = size / PASSAGE_BYTES
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and a linear score, with the feature scaling they were fitted on."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Activations for stacked passages; ``first`` is the row at which each document starts."""
        w = self.weights
        counts = np.diff(np.append(first, len(x)))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        raw = (value * gate) @ w["attend"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), counts))
        attention = e / np.repeat(np.add.reduceat(e, first), counts)
        bag = np.add.reduceat(attention[:, None] * h, first)
        score = _sigmoid(bag @ w["score"] + w["score_bias"])
        return {"x": x, "h": h, "value": value, "gate": gate, "attention": attention, "bag": bag, "score": score,
                "counts": counts}

    def gradients(self, a: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, from the activations of ``forward``."""
        w = self.weights
        d_logit = (a["score"] - labels) / len(labels)
        d_bag = np.repeat(d_logit[:, None] * w["score"], a["counts"], axis=0)
        d_attention = (d_bag * a["h"]).sum(1)
        weighted = np.add.reduceat(a["attention"] * d_attention, first)
        d_raw = a["attention"] * (d_attention - np.repeat(weighted, a["counts"]))
        d_value = d_raw[:, None] * w["attend"] * a["gate"] * (1 - a["value"] ** 2)
        d_gate = d_raw[:, None] * w["attend"] * a["value"] * a["gate"] * (1 - a["gate"])
        d_h = a["attention"][:, None] * d_bag + d_value @ w["value"].T + d_gate @ w["gate"].T
        d_in = d_h * (1 - a["h"] ** 2)
        return {"encode": a["x"].T @ d_in, "encode_bias": d_in.sum(0), "value": a["h"].T @ d_value,
                "gate": a["h"].T @ d_gate, "attend": (a["value"] * a["gate"]).T @ d_raw,
                "score": a["bag"].T @ d_logit, "score_bias": d_logit.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 300, rate: float = 0.02,
        decay: float = 1e-4) -> AttentionModel:
    """Fit on bags of passages with 0/1 labels (Adam, full batches, fixed seed).  No bags: a constant score of 0.5."""
    rng = np.random.default_rng(5)
    shapes = {"encode": (FEATURES, hidden), "encode_bias": (hidden,), "value": (hidden, hidden),
              "gate": (hidden, hidden), "attend": (hidden,), "score": (hidden,), "score_bias": ()}
    weights = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) if s and "bias" not in k
               else np.zeros(s, np.float32) for k, s in shapes.items()}
    if not len(labels):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), weights | {"score": np.zeros(hidden)})
    x = np.concatenate(bags)
    first = np.cumsum([0] + [len(b) for b in bags[:-1]])
    model = AttentionModel(x.mean(0), x.std(0) + 1e-3, weights)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for name, g in model.gradients(model.forward(x, first), first, labels).items():
            g = g + decay * weights[name]
            m, v = moments[name]
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            moments[name] = m, v
            weights[name] = weights[name] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 6000) -> AttentionModel:
    """Fit on at most ``max_docs`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; rows with a null label are left out.  Passages are encoded on
    the executors, and only their features reach the driver.
    """
    sample = bounded_sample(docs, labels.select("doc_id", "label").filter("label is not null"), max_docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = batch.column("text").to_pylist(), batch.column("label").to_pylist()
            yield pa.record_batch([pa.array([encode_passages(t).tobytes() for t in texts], pa.binary()),
                                   pa.array(marks, pa.int32())], names=["bag", "label"])

    rows = (sample.select("text", F.col("label").cast("int")).mapInArrow(encode, "bag binary, label int")
            .toArrow().to_pydict())
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]]
    return fit(bags, np.array(rows["label"], dtype=np.float32))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``top_passage`` (byte offset of the passage with most attention).

    Whole texts are scored in one pass without a shuffle.  Null and empty texts are scored as one empty passage;
    repeated rows get equal scores; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                bags = [encode_passages(t.as_py()) for t in part.column("text")]
                first = np.cumsum([0] + [len(b) for b in bags[:-1]])
                a = model.forward(np.concatenate(bags), first)
                best = [int(a["attention"][f:f + n].argmax()) * PASSAGE_BYTES for f, n in zip(first, a["counts"])]
                yield pa.record_batch([part.column("doc_id"), pa.array(a["score"].astype(float)),
                                       pa.array(best, pa.int64())], names=["doc_id", "score", "top_passage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, top_passage long")
