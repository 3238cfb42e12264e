"""Toxic passages: maximum-scoring segments over word log-odds.

Words are weighed by how much more often they occur in toxic documents than in
others, shrunk by a Dirichlet prior from all documents.  One pass over a text finds
every passage whose total weight cannot be raised by extending or cutting it.
High totals arise by chance in long texts too, so the totals are turned into
extreme-value terms of the text's length before they are added up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import hash_share, map_rows
from shopmarts.llm.words import word_hashes

#: Labelled documents to learn from at most (about), drawn by a hash of doc_id.
TRAINING_DOCS = 20_000
#: Documents' worth of prior counts, and standard errors a word's log-odds must exceed to count.
PRIOR_DOCS, CERTAIN = 200.0, 2.5
#: What each word without a weight of its own costs a passage.
COST = 0.05
LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class ToxicityModel:
    """Weights of the telling words by hash, and the calibration of passage totals."""

    words: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, texts: list[str | None]) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
        """(first word, end, total) of each text's passages, and the texts' word counts."""
        found, cuts = word_hashes(texts, LETTERS)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        places = np.flatnonzero(self.words[at] == found) if len(self.words) and len(found) else np.empty(0, int)
        weight = self.weights[at[places]] if len(places) else np.empty(0)
        ends = np.searchsorted(places, cuts)
        return [segments((places[a:b] - start).tolist(), weight[a:b].tolist())
                for a, b, start in zip(ends[:-1], ends[1:], cuts)], np.diff(cuts)

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Sum over a text's passages of how far each exceeds the greatest total expected by chance."""
        passages, sizes = self.passages(texts)
        return np.array([sum(max(0.0, self.decay * s - np.log1p(n) / 2) for _, _, s in p)
                         for p, n in zip(passages, sizes)])

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the curve of ``chance``; roots keep a few very high totals from flattening it for short passages."""
        self.slope, self.offset = fit_logistic(np.sqrt(evidence), toxic)

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.sqrt(evidence) + self.offset, -50, 50)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.chance(self.evidence(texts))


def segments(places: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages, given the weighed words' places; others cost ``COST`` each.

    Every candidate keeps the running total before and after it.  A new one is
    joined to the last candidate that began lower, if that one ended lower than
    it.  Each candidate also keeps the place of the last one that began lower, so
    the search skips all others and the scan takes linear time.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for place, weight in zip(places, weights):
        total -= COST * (place - last)
        last = place + 1
        left, total = total, total + weight
        if weight <= 0:
            continue
        first, right, k = place, total, len(kept) - 1
        while True:
            while k >= 0 and kept[k][2] >= left:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= right:
                break
            first, _, left, _, lower = kept[k]
            del kept[k:]
            k = lower
        kept.append((first, place + 1, left, right, k))
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def decay_of(weights: np.ndarray, rates: np.ndarray) -> float:
    """The exponent at which chance totals die out: the positive root of E[exp(x * weight)] = 1."""
    rest = max(1 - rates.sum(), 1e-9)

    def mean(x):
        return rest * np.exp(-COST * x) + (rates * np.exp(x * weights)).sum() - 1

    low, high = 1e-6, 1.0
    while mean(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 0 else (low, middle)
    return high


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull to zero."""
    features, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - y) + 1e-2 * w
        w = w - np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2), slope)
    return max(float(w[0]), 0.0), float(w[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows without id, text or label are left out.  The driver receives the
    telling words and one number per sampled document.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    share = sample_docs / max(labels.count(), 1)
    chosen = hash_share("doc_id", F.lit("toxicity")) < share
    drawn = F.broadcast(labels.where(chosen))  # about sample_docs small rows, so that no text is shuffled
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull() & chosen).join(drawn, "doc_id")

    def distinct(texts):
        words, cuts = word_hashes(texts, LETTERS)
        return [[np.unique(words[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]]

    counted = map_rows(rows, ["text"], {"words": "array<long>"}, distinct, ["toxic"])
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), offset=5.0 if sizes.get(1) else -5.0)
    n0, n1 = float(sizes[0]), float(sizes[1])
    per_word = counted.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("y1"), F.sum(1 - F.col("toxic")).cast("double").alias("y0"))
    prior = F.lit(PRIOR_DOCS) * (F.col("y0") + F.col("y1")) / (n0 + n1)
    odds = [F.log((F.col(y) + prior) / (n + PRIOR_DOCS - F.col(y) - prior)) for y, n in (("y1", n1), ("y0", n0))]
    error = F.sqrt(1 / (F.col("y1") + prior) + 1 / (F.col("y0") + prior))
    table = (per_word.withColumn("weight", odds[0] - odds[1]).where(F.abs("weight") > CERTAIN * error)
             .withColumn("rate", F.col("y0") / n0).select("word", "weight", "rate").toArrow())
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    weights, rates = table["weight"].to_numpy()[order], table["rate"].to_numpy()[order]
    model = ToxicityModel(words[order], weights)
    if len(words):
        raised = weights > 0
        mean_words = rows.select(F.avg(F.size(F.split("text", r"\s+")))).first()[0]
        model.decay = decay_of(weights[raised], rates[raised] / max(mean_words, 1))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    seen = map_rows(rows, ["text"], {"x": "double"}, lambda texts: [shared.value.evidence(texts)],
                    ["toxic"]).toArrow()
    model.calibrate(seen["x"].to_numpy(), seen["toxic"].to_numpy().astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) of the whole ``text``; null and empty texts get that of a text without passages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs, ["text"], {"score": "double"}, lambda texts: [shared.value.score(texts)], keep)
