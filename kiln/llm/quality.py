"""Text quality as a generalised additive model with pairwise interactions.

Features of a text are cut into bins.  Training visits the features in turn and adds a
little of a shallow tree to each one's lookup table, then does the same for the pairs that
explain most of what is left (Lou et al., 2013).  A score is a sum of table entries.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts

FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "top_pair", "repeated_lines", "line_words",
    "upper", "digits", "symbols", "marks", "spaces", "plain_words",
)
_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    np.isin(_BYTES, list(b"!\"'(),-.:;?")),
    np.isin(_BYTES, list(b" \t\n\r")),
]).T.astype(float)


def features(text: str | None) -> list[float]:
    """Numbers in the order of ``FEATURES``; an empty text has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _CLASSES / len(raw)
    seen, pairs = Counter(words), Counter(zip(words, words[1:]))
    lines = [x for x in text.split("\n") if x.strip()]
    n = len(words)
    return [
        float(np.log(n)), sum(map(len, words)) / n, len(seen) / n, seen.most_common(1)[0][1] / n,
        max(pairs.values(), default=0) / n, 1 - len(set(lines)) / len(lines), n / len(lines),
        *shares.tolist(), sum(map(str.isalpha, seen)) / len(seen),
    ]


@dataclass
class AdditiveModel:
    """``edges`` cut each feature into bins; ``tables`` hold one entry a bin, ``pairs`` one
    entry for two features' bins together."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at = self.bins(rows)
        total = self.base + sum(t[at[:, f]] for f, t in enumerate(self.tables))
        for (f, g), t in self.pairs.items():
            total = total + t[at[:, f], at[:, g]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull**2 / (weight + 1.0)


def _stump(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of one split over a row of bins: the step that each bin gets."""
    left, load = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
    cut = int(np.argmax(_gain(left, load) + _gain(pull.sum() - left, weight.sum() - load))) + 1
    low = pull[:cut].sum() / (weight[:cut].sum() + 1.0)
    high = pull[cut:].sum() / (weight[cut:].sum() + 1.0)
    return np.where(np.arange(len(pull)) < cut, low, high)


def _tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Two levels over a grid of bins: the first axis splits, then each half by the second."""
    if pull.ndim == 1:
        return _stump(pull, weight)
    best, step = -1.0, np.zeros_like(pull)
    for cut in range(1, len(pull)):
        halves = [(slice(0, cut), pull[:cut].sum(0), weight[:cut].sum(0)), (slice(cut, None), pull[cut:].sum(0), weight[cut:].sum(0))]
        steps = [_stump(p, w) for _, p, w in halves]
        gain = sum(float((s * p).sum()) for s, (_, p, _) in zip(steps, halves))
        if gain > best:
            best, step = gain, np.zeros_like(pull)
            for s, (rows, _, _) in zip(steps, halves):
                step[rows] = s
    return step


def fit(rows: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 150, rate: float = 0.15, pairs: int = 4, pair_rounds: int = 40) -> AdditiveModel:
    """Fit on features and 0/1 labels.  With one class only, every score is near that class."""
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.empty(0) for f in range(rows.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    at, total = model.bins(rows), np.full(len(rows), model.base)

    def boost(where: tuple[np.ndarray, ...], table: np.ndarray) -> None:
        nonlocal total
        p = 1 / (1 + np.exp(-total))
        flat = np.ravel_multi_index(where, table.shape)
        pull = np.bincount(flat, labels - p, table.size).reshape(table.shape)
        weight = np.bincount(flat, p * (1 - p), table.size).reshape(table.shape)
        step = np.clip(rate * _tree(pull, weight), -0.5, 0.5)
        table += step
        total = total + step.ravel()[flat]

    useful = [f for f, e in enumerate(edges) if len(e)]
    for _ in range(rounds):
        for f in useful:
            boost((at[:, f],), model.tables[f])

    def left_over(pair: tuple[int, int]) -> float:
        f, g = pair
        p, shape = 1 / (1 + np.exp(-total)), (len(edges[f]) + 1, len(edges[g]) + 1)
        flat = np.ravel_multi_index((at[:, f], at[:, g]), shape)
        return float(_gain(np.bincount(flat, labels - p), np.bincount(flat, p * (1 - p))).sum())

    every = [(f, g) for i, f in enumerate(useful) for g in useful[i + 1 :]]
    for f, g in sorted(every, key=left_over, reverse=True)[:pairs]:
        model.pairs[f, g] = np.zeros((len(edges[f]) + 1, len(edges[g]) + 1))
    for _ in range(pair_rounds):
        for (f, g), table in model.pairs.items():
            boost((at[:, f], at[:, g]), table)
    return model


def text_features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, features)`` of every whole text."""
    kind = docs.schema[key].dataType.simpleString()
    make = lambda keys, texts: {"id": keys, "features": [features(t) for t in texts]}
    return map_texts(docs, key, text, f"id {kind}, features array<double>", lambda: make).withColumnRenamed("id", key)


def train(features: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most_rows: int = 40_000) -> AdditiveModel:
    """Fit on at most ``most_rows`` labelled rows, chosen by a hash of their key.  Rows with a
    null key or label are left out."""
    known = features.join(labels.filter(F.col(label).isNotNull()).select(key, F.col(label).alias("label")), key)
    # Only hashes low enough for slightly more rows than wanted (ten standard deviations) are sorted,
    # however many partitions there are.
    share = (most_rows + 10 * most_rows**0.5) / max(known.count(), 1)
    place = F.xxhash64(key)
    low = known.filter(place < int(share * 2**64) - 2**63) if share < 1 else known
    rows = low.orderBy(place, key, "label").limit(most_rows).select("features", "label").toPandas()
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy(dtype=float))


def score(features: DataFrame, model: AdditiveModel, key: str = "doc_id") -> DataFrame:
    """``(key, score)``: the probability of label 1.  Null and empty texts have a score too;
    repeated and null keys are kept."""
    kind = features.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows = np.array(batch["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
            yield batch[[key]].assign(score=model.score(rows))

    return features.select(key, "features").mapInPandas(run, f"`{key}` {kind}, score double")
