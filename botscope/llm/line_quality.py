"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own statistics and those of its neighbours speak for
one label, and the chain ties neighbouring labels together.  Forward-backward gives
each line's chance of being good; averaged by line length and calibrated, they are the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botscope.llm.labelled import labelled_sample
from botscope.llm.texts import as_bytes, bound_batches, id_and_text

# Kinds of bytes that a line is measured by; all others are letters.
KINDS = {1: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2: b"0123456789", 3: b" \t\r\x0b\x0c\n", 4: b"#*$%&|<>", 5: b"!", 6: b".,;:?-()[]{}\"'/\\@^_`~+="}
KIND_OF = np.zeros(256, np.int64)
for _kind, _bytes in KINDS.items():
    KIND_OF[[*_bytes]] = _kind
LINE_FEATURES = 11
MARGIN = 0.1  # how far from one half a labelled document's mean must be
PUSH_RATE = 2.0


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(statistics of every line with those of its neighbours, line lengths); an empty text is one empty line."""
    lines = text.split(b"\n")
    data = np.frombuffer(text, np.uint8)
    line = np.cumsum(data == 10)
    line -= data == 10
    kinds = np.bincount(line * 8 + KIND_OF[data], minlength=8 * len(lines)).reshape(-1, 8)[: len(lines)]
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    words = [x.split() for x in lines]
    n = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.array([len(set(w)) for w in words])
    seen: set[bytes] = set()
    again = np.zeros(len(lines))
    for i, x in enumerate(lines):
        if n[i]:
            again[i] = x in seen
            seen.add(x)
    full, many = np.maximum(length, 1), np.maximum(n, 1)
    own = np.column_stack(
        [
            np.ones(len(lines)),
            np.log1p(length) / 5,
            *(kinds[:, k] / full for k in (1, 2)),
            *(np.minimum(kinds[:, k] / many, 2.0) for k in (4, 5, 6)),
            1 - distinct / many,
            np.minimum((length - kinds[:, 3]) / many / 10, 2.0),
            again,
            length == 0,
        ]
    )
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), length


def forward_backward(
    potential: np.ndarray, lengths: np.ndarray, change: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 for every element of many chains, and the expected number of each label pair.

    ``potential`` speaks for label 1, chains lie one after another, and ``change`` holds
    the 2 x 2 log weights of neighbouring labels.
    """
    order = np.argsort(-lengths, kind="stable")
    start = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    top = np.maximum(potential, 0)
    node = np.column_stack([np.exp(-top), np.exp(potential - top)])
    step = np.exp(change - change.max())
    ahead, back = np.empty_like(node), np.ones_like(node)
    for t, k in enumerate(active):
        at = start[:k] + t
        a = node[at] if t == 0 else (ahead[at - 1] @ step) * node[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[: active[t]] + t
        seen = back[at] * node[at]
        both = ahead[at - 1][:, :, None] * step * seen[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = seen @ step.T
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(axis=1), pairs


@dataclass
class LineModel:
    """Weights of the line statistics, of neighbouring labels, and of the calibration."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def line_chances(self, text: bytes) -> np.ndarray:
        """Chance of being good for every line of a text."""
        features, length = line_features(text)
        return forward_backward(features @ self.weights, np.array([len(length)]), self.change)[0]

    def share_good(self, features: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Length-weighted mean chance of a good line, per document."""
        good, _ = forward_backward(features @ self.weights, lines, self.change)
        first, weight = np.cumsum(lines) - lines, length + 1.0
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def score(self, share: np.ndarray) -> np.ndarray:
        """Calibrated chance that a document is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (share - 0.5) + self.shift, -30, 30)))


def _descend(parameters: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Gradient descent with momentum and per-parameter scale."""
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for i in range(1, steps + 1):
        g = gradient(parameters)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        parameters = parameters - rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return parameters


def fit_lines(texts: list[bytes], good: np.ndarray, steps: int = 250) -> LineModel:
    """Fit on whole documents of which only the document's quality is known; without texts, every score is one half.

    The labels of lines are hidden.  A first third of the steps takes every line for what its
    document is, without the chain.  From then on the model labels the lines itself,
    and a document's quality only says on which side of one half, by MARGIN at least, the
    length-weighted mean of its lines lies.  So prose in a bad document can be good.
    """
    width = 3 * LINE_FEATURES
    if not texts:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    features, lengths = zip(*map(line_features, texts), strict=True)
    lines = np.array([len(x) for x in lengths])
    features, length = np.vstack(features), np.concatenate(lengths)
    first, weight = np.cumsum(lines) - lines, length + 1.0
    side = np.where(good, 1.0, -1.0)
    push = np.zeros(len(texts))  # moves all lines of a document towards its side

    def alike(p: np.ndarray) -> np.ndarray:
        chance = 1 / (1 + np.exp(-np.clip(features @ p, -30, 30)))
        return features.T @ (chance - np.repeat(good, lines)) / len(length) + 1e-4 * p

    def hidden(p: np.ndarray) -> np.ndarray:
        potential, change = features @ p[:width], p[width:].reshape(2, 2)
        chance, pairs = forward_backward(potential, lines, change)
        label, label_pairs = forward_backward(potential + np.repeat(push * side, lines), lines, change)
        mean = np.add.reduceat(label * weight, first) / np.add.reduceat(weight, first)
        push[:] = np.maximum(0.0, push + PUSH_RATE * (MARGIN - side * (mean - 0.5)))
        return np.concatenate([features.T @ (chance - label), (pairs - label_pairs).ravel()]) / len(length) + 1e-4 * p

    p = _descend(np.zeros(width), alike, steps // 3, 0.1)
    p = _descend(np.concatenate([p, np.zeros(4)]), hidden, steps - steps // 3, 0.03)
    model = LineModel(p[:width], p[width:].reshape(2, 2))
    share = model.share_good(features, length, lines) - 0.5

    def calibration(q: np.ndarray) -> np.ndarray:
        error = 1 / (1 + np.exp(-np.clip(q[0] * share + q[1], -30, 30))) - good
        return np.array([(error * share).mean(), error.mean()]) + 1e-4 * q

    model.slope, model.shift = map(float, _descend(np.array([4.0, 0.0]), calibration, 400, 0.1))
    return model


def fit_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_bytes: int = 50_000) -> LineModel:
    """Fit on at most ``max_documents`` labelled documents of up to ``max_bytes`` bytes, which bounds what the driver gets."""
    sample = labelled_sample(docs, labels, "quality", max_documents).where(f"octet_length(text) <= {max_bytes}")
    rows = sorted(sample.select("doc_id", "label", "text").collect())
    return fit_lines([r["text"].encode() for r in rows], np.array([r["label"] == 1 for r in rows], bool))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score, predicted) for every whole text; null texts are empty, and an empty text is one empty line."""
    bound_batches(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shares: list[np.ndarray] = []
            held, size = [], 0

            def flush(held=held, shares=shares) -> None:
                features, lengths = zip(*held, strict=True)
                lines = np.array([len(x) for x in lengths])
                shares.append(model.share_good(np.vstack(features), np.concatenate(lengths), lines))
                held.clear()

            for text in as_bytes(b.column("text")):
                held.append(line_features(text))
                size += len(held[-1][1])
                if size > 100_000:
                    flush()
                    size = 0
            if held:
                flush()
            score = model.score(np.concatenate(shares)) if shares else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return id_and_text(docs).mapInArrow(scored, "doc_id long, score double, predicted int")
