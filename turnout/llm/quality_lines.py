"""Document quality from a linear-chain conditional random field over its lines.

Every line is good or bad.  Its score uses the line's own signs and those of its neighbours, and
neighbouring lines prefer equal labels.  Forward-backward gives each line's probability of being good,
and the length-weighted mean over the lines, calibrated on training documents, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import SPACED_WORDS, blocks, split_words, text_bytes, word_hashes

#: Labelled documents the model is fitted on, at most.
MOST_TRAINING = 6000
#: Log-odds that a line has the label of its document.
READING = 2.0
#: Shares of the fitted pull that are tried on texts kept out of the calibration.
PULL_SHARES = (0.125, 0.25, 0.5, 1.0)

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "symbol": b"#*$%&|<>", "mark": b"!?",
          "stop": b".,;:", "space": b" \t\r", "beyond": range(128, 256)}
FEATURES = len(_KINDS) + 4


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of every line, its length in bytes, and the bounds of the texts; an empty text is one empty line."""
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    # A line ends at its line feed or at the end of its text.
    ends = np.sort(np.concatenate([breaks, bounds[1:]]), kind="stable")
    per_text = np.diff(np.searchsorted(breaks, bounds)) + 1
    first = np.concatenate([[0], np.cumsum(per_text)])
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = bounds[:-1]
    # Sorting put a text's end after its own line feeds, and before those of the next text.
    size = np.maximum(ends - starts, 0)
    out = np.zeros((len(ends), FEATURES), dtype=np.float32)
    safe = np.maximum(size, 1)
    for i, members in enumerate(_KINDS.values()):
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        total = np.concatenate([[0], np.cumsum(table[data])])
        out[:, i] = (total[starts + size] - total[starts]) / safe
    words = split_words(texts, SPACED_WORDS)
    if len(words.starts):
        hashes, line = word_hashes(words), np.searchsorted(ends, words.starts, side="right")
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        n = np.bincount(line, minlength=len(ends))
        out[:, -4] = np.bincount(line, weights=again, minlength=len(ends)) / np.maximum(n, 1)
        out[:, -3] = np.minimum(n / 50, 1)
        out[:, -2] = np.minimum(size / np.maximum(n, 1) / 20, 1)
    out[:, -1] = 1
    return out, size, first


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's signs beside those of the line before and after it in the same text, zero where there is none."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([features, before, after], axis=1)


def _messages(odds: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line the chance of being good by its own signs, by all lines up to it, and by those after it.

    All chains advance together, the long ones last.
    """
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    starts, lengths = first[:-1][order], n[order]
    pull = np.exp(stay)
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    ahead, behind = good.copy(), np.full(len(odds), 0.5)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        p = ahead[at - 1]
        up = (p * pull + (1 - p)) * good[at]
        ahead[at] = up / (up + (p + (1 - p) * pull) * (1 - good[at]))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        p = behind[at] * good[at]
        q = (1 - behind[at]) * (1 - good[at])
        behind[at - 1] = (p * pull + q) / ((p + q) * (1 + pull))
    return good, ahead, behind


def marginals(odds: np.ndarray, first: np.ndarray, stay: float) -> np.ndarray:
    """Probability that each line is good, given log-odds of its signs and the pull between equal neighbours."""
    _, ahead, behind = _messages(odds, first, stay)
    up = ahead * behind
    return up / (up + (1 - ahead) * (1 - behind))


def expectations(odds: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it equals the line before it; 0 for the first line of a text."""
    good, ahead, behind = _messages(odds, first, stay)
    up, q = ahead * behind, np.ones(len(odds))
    q[1:] = ahead[:-1]
    yes, no, pull = good * behind, (1 - good) * (1 - behind), np.exp(stay)
    same = pull * (q * yes + (1 - q) * no)
    same = same / (same + q * no + (1 - q) * yes)
    same[first[:-1]] = 0
    return up / (up + (1 - ahead) * (1 - behind)), same


def _mean_good(odds: np.ndarray, size: np.ndarray, first: np.ndarray, stay: float) -> np.ndarray:
    weight = size + 1.0
    good = np.add.reduceat(marginals(odds, first, stay) * weight, first[:-1])
    return good / np.add.reduceat(weight, first[:-1])


@dataclass
class LineModel:
    """Weights of the signs, the pull between neighbours, and the logistic calibration of the mean."""

    weights: np.ndarray
    stay: float
    slope: float
    base: float

    def score(self, odds: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * _mean_good(odds, size, first, self.stay) + self.base)))


def slopes(inputs: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray, stay: float) -> tuple[np.ndarray, float]:
    """Gradient of the mean log-likelihood of the documents' labels, for the signs' weights and the pull.

    Line labels are hidden.  A document's label is a reading of each of its lines that is right with log-odds
    ``READING``, so the gradient is what is expected with the readings less what is expected without them.
    Every document counts the same, however many lines it has.
    """
    lines = np.diff(first)
    share = np.repeat(1 / lines, lines) / len(labels)
    odds = inputs @ weights
    read, read_same = expectations(odds + READING * np.repeat(2 * labels - 1, lines), first, stay)
    free, free_same = expectations(odds, first, stay)
    return (share * (read - free)) @ inputs, float(share @ (read_same - free_same))


def fit(features: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 120) -> LineModel:
    """Fit by gradient ascent (Adam) on whole texts, given as the lines' features and sizes and the texts' bounds.

    Training documents have one label for all their lines, which makes the pull stronger than mixed texts bear.  So
    the share of it that tells every fourth text's label best is kept.
    """
    at = np.zeros(3 * FEATURES + 1)
    if len(labels) == 0:
        return LineModel(at[:-1], 0.0, 0.0, 0.0)
    inputs = with_neighbours(features, first)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for i in range(1, steps + 1):
        slope = np.append(*slopes(inputs, first, labels, at[:-1], at[-1])) - 1e-4 * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        at = at + 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    odds, kept = inputs @ at[:-1], np.arange(len(labels)) % 4 == 0
    tried = []
    for share in PULL_SHARES:
        mean = _mean_good(odds, size, first, share * at[-1])
        slope, base = _calibrate(mean[~kept], labels[~kept])
        tried.append((float(np.logaddexp(0, (1 - 2 * labels) * (slope * mean + base))[kept].mean()), share * float(at[-1]), mean))
    _, stay, mean = min(tried, key=lambda t: t[:2])
    return LineModel(at[:-1], stay, *_calibrate(mean, labels))


def _calibrate(mean: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the label on the mean by Newton steps, with a weak pull to zero."""
    x, theta = np.stack([mean, np.ones(len(mean))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        slope = x.T @ (labels - p) - 0.1 * theta
        theta = theta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(theta[0]), 0.0), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> LineModel:
    """Fit on up to ``most`` documents with a quality label (doc_id, quality), chosen by the id's hash.

    The driver receives the features of their lines.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                features, size, first = line_features(rows.column("text"))
                raw = [features[a:b].tobytes() for a, b in zip(first, first[1:])]
                sizes = [size[a:b].astype(np.int64).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(raw, pa.binary()), pa.array(sizes, pa.binary())],
                                                 names=["doc_id", "quality", "features", "size"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.col("quality").cast("double").alias("quality"), "text")
    rows = texts.mapInArrow(run, "doc_id long, quality double, features binary, size binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("size", "ascending"), ("features", "ascending")])
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    sizes = [np.frombuffer(b, dtype=np.int64) for b in rows.column("size").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sizes], dtype=np.int64)])
    return fit(features, np.concatenate([np.zeros(0, dtype=np.int64), *sizes]), first, rows.column("quality").to_numpy())


def score_documents(docs: DataFrame, model: LineModel, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, score) for every row; null and empty texts count as one empty line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds, sizes, counts = [], [], [[0]]
            for rows in blocks(batch, "text"):
                features, size, first = line_features(rows.column("text"))
                odds.append(with_neighbours(features, first) @ model.weights)
                sizes.append(size)
                counts.append(np.diff(first))
            if odds:
                score = model.score(np.concatenate(odds), np.concatenate(sizes), np.cumsum(np.concatenate(counts)))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(run, "doc_id long, score double")
