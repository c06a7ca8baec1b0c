"""Tell good text from bad with Naive Bayes support vectors."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import label_share, training_texts

_BITS = 16
_SIZE = 1 << _BITS
_BLOCK = 1 << 20
# The last places of the table: the constant, and how large a share of the word pairs repeat one word.
_CONSTANT = _SIZE - 1
_REPEATS = ((0.02, _SIZE - 2), (0.1, _SIZE - 3), (0.3, _SIZE - 4), (0.6, _SIZE - 5))


def ngrams(text: str | None) -> np.ndarray:
    """The places of a text's distinct n-grams in the table: runs of 1 to 3 bytes, and repeated words."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    seen = np.zeros(_SIZE, bool)
    shift = np.uint32(32 - _BITS)
    for at in range(0, len(raw), _BLOCK):
        one = raw[at : at + _BLOCK + 2].astype(np.uint32)
        two = one[:-1] | one[1:] << np.uint32(8)
        three = two[:-1] | one[2:] << np.uint32(16)
        for n, gram in enumerate((one, two, three)):
            seen[(gram | np.uint32(n << 24)) * np.uint32(2654435761) >> shift] = True
    seen[_SIZE - 5 :] = False
    words = (text or "").split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    for share, place in _REPEATS:
        seen[place] = again >= share
    seen[_CONSTANT] = True
    return np.flatnonzero(seen)


class Model:
    """One weight per n-gram; a text's margin is their sum over its n-grams, by the length of its features."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, slope: float, offset: float):
        self.squares, self.weights = (ratios * ratios).astype(np.float32), (ratios * weights).astype(np.float32)
        self.slope, self.offset = slope, offset

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(self.squares[grams].sum()))

    def score(self, text: str | None) -> float:
        """The probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def _hinge(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: float, passes: int = 30) -> np.ndarray:
    """Weights of a linear hinge-loss model over unit-length rows, by dual coordinate descent."""
    weights, alpha, rng = np.zeros(len(ratios)), np.zeros(len(rows)), np.random.default_rng(0)
    values = [ratios[r] / np.linalg.norm(ratios[r]) for r in rows]
    for _ in range(passes):
        most = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient, 0.0), cost)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                most = max(most, abs(new - alpha[i]))
                alpha[i] = new
        if most < 1e-3 * cost:
            break
    return weights


def calibrate(features: np.ndarray, truth: np.ndarray, prior: float, steps: int = 100) -> np.ndarray:
    """Logistic weights for ``features`` (the last one constant), with classes weighed to the share ``prior`` of 1."""
    share = np.clip(truth.mean(), 1e-6, 1 - 1e-6)
    weigh = np.where(truth == 1, prior / share, (1 - prior) / (1 - share))
    out = np.zeros(features.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ out, -30, 30)))
        slope = features.T @ (weigh * (guess - truth)) / len(truth) + 1e-3 * out
        curve = (features * (weigh * guess * (1 - guess))[:, None]).T @ features / len(truth) + 1e-3 * np.eye(len(out))
        step = np.linalg.solve(curve, slope)
        out -= step
        if np.abs(step).max() < 1e-6:
            break
    return out


def fit(texts: pd.DataFrame, prior: float = 0.5, cost: float = 3.0) -> Model:
    """Fit on ``texts`` (text, label 0 or 1).  With one class or none, every text scores ``prior``.

    N-gram indicators are scaled by the log of how much likelier the n-gram is in class 1, then a hinge-loss
    model is fitted.  Scores are calibrated on texts that the model of the other half of the sample has not seen.
    """
    truth = texts["label"].to_numpy(np.int64)
    if len(set(truth)) < 2 or min(np.bincount(truth)) < 2:
        return Model(np.ones(_SIZE), np.zeros(_SIZE), 1.0, float(np.log(prior / (1 - prior))))
    rows, signs = [ngrams(t) for t in texts["text"]], 2 * truth - 1

    def train(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.ones((2, _SIZE))
        for i in part:
            counts[truth[i], rows[i]] += 1
        share = counts / counts.sum(axis=1, keepdims=True)
        ratios = np.log(share[1] / share[0])
        ratios[_CONSTANT] = 1.0
        return ratios, _hinge([rows[i] for i in part], ratios, signs[part], cost)

    # Each class is dealt to both halves in turn.
    half = np.zeros(len(truth), np.int64)
    for label in (0, 1):
        half[truth == label] = np.arange((truth == label).sum()) % 2
    margins = np.zeros(len(truth))
    for side in (0, 1):
        part = Model(*train(np.flatnonzero(half != side)), 1.0, 0.0)
        for i in np.flatnonzero(half == side):
            margins[i] = part.margin(rows[i])
    slope, offset = calibrate(np.column_stack([margins, np.ones(len(margins))]), truth, prior)
    return Model(*train(np.arange(len(truth))), float(slope), float(offset))


def score_column(model: Model, text: Column) -> Column:
    """The model's score of each whole text, null and empty ones included."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> Model:
    """A model of ``labels.quality``, fitted on a sample of at most ``max_rows`` labelled texts."""
    return fit(training_texts(docs, labels, "quality", max_rows), prior=label_share(labels, "quality"))


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float = 0.3, max_rows: int = 6_000) -> DataFrame:
    """``docs`` without the texts that score below ``min_score``; all columns stay as they are."""
    model = quality_model(docs, labels, max_rows)
    return docs.filter(score_column(model, docs["text"]) >= min_score)
