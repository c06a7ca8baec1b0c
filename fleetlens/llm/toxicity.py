"""Tell toxic text from ordinary text by which of two zstandard dictionaries compresses it better."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import label_share, training_texts
from fleetlens.llm.quality import calibrate
from fleetlens.llm.words import mix

# Neighbours overlap, so a word stands whole in one of them.  Windows this short keep their literals uncoded, so a length changes only with what the dictionary matches.
_WINDOW, _STEP = 60, 40
_GAINS = (1, 2, 3, 4, 5, 6)
_GRAM, _GRAM_BITS = 6, 22
_ORDINARY_BYTES, _TOXIC_BYTES = 8192, 8192
_SETTINGS = {
    "window_log": 15,
    "hash_log": 13,
    "chain_log": 12,
    "search_log": 3,
    "min_match": 4,
    "target_length": 16,
    "strategy": zstandard.STRATEGY_GREEDY,
    "write_content_size": False,
    "write_checksum": False,
    "write_dict_id": False,
}


def _plain(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").split())


def _windows(raw: bytes) -> list[bytes]:
    return [raw[i : i + _WINDOW] for i in range(0, max(1, len(raw) - _WINDOW + _STEP), _STEP)]


def _grams(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8).astype(np.uint64)
    size = max(0, len(data) - _GRAM + 1)
    total = np.zeros(size, np.uint64)
    for i in range(_GRAM):
        total = total * np.uint64(257) + data[i : i + size]
    return (mix(total) >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)


def toxic_pieces(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """The parts of toxic texts whose byte n-grams are far commoner there than in ordinary texts, best first.

    Labels mark whole texts while the toxic part may be a few words, so only these parts teach the dictionary.
    N-grams are tested by their log-likelihood ratio over the numbers of texts that hold them.  Parts rank by the
    number of different surroundings they stand in, so a passage copied from text to text counts once.
    """
    held = np.zeros((2, 1 << _GRAM_BITS), np.float32)
    for side, texts in enumerate((ordinary, toxic)):
        for raw in texts:
            held[side, np.unique(_grams(raw))] += 1
    used = np.flatnonzero(held[1] >= 3)
    few, many = held[0, used].astype(float), held[1, used].astype(float)
    sizes = np.array([len(ordinary), len(toxic)], float)
    expected = (few + many)[:, None] * sizes / sizes.sum()
    ratio = np.zeros(len(used))
    for seen, guess in ((few, expected[:, 0]), (many, expected[:, 1])):
        for a, b in ((seen, guess), (sizes[0 if seen is few else 1] - seen, sizes[0 if seen is few else 1] - guess)):
            ratio += 2 * np.where(a > 0, a * np.log(np.maximum(a, 1e-9) / np.maximum(b, 1e-9)), 0)
    lift = (many + 0.5) / sizes[1] / ((few + 0.5) / sizes[0])
    marked = np.zeros(1 << _GRAM_BITS, np.float32)
    telling = (ratio > 30) & (lift > 5)
    marked[used[telling]] = ratio[telling]
    around: dict[bytes, set[bytes]] = {}
    for raw in toxic:
        value = marked[_grams(raw)]
        if value.any():
            # N-grams that reach into the surroundings tell less than the best one near them, and are left out.
            near = np.lib.stride_tricks.sliding_window_view(np.pad(value, _GRAM), 2 * _GRAM + 1).max(axis=1)
            hit = (value > 0) & (value >= near / 2)
            cover = np.zeros(len(raw), bool)
            for i in range(_GRAM):
                cover[i : i + len(hit)] |= hit
            edge = np.flatnonzero(np.diff(cover.astype(np.int8), prepend=0, append=0))
            for a, b in zip(edge[::2], edge[1::2]):
                around.setdefault(raw[a:b].strip(), set()).add(raw[max(0, a - 8) : a] + raw[b : b + 8])
    return [p for p in sorted(around, key=lambda p: (-len(around[p]), p)) if len(around[p]) >= 3]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """(ordinary, toxic) dictionaries.  The toxic one also holds the ordinary one.

    So both compress ordinary text alike, and lengths differ where a text has toxic parts.
    """
    windows = [w for raw in ordinary for w in _windows(raw)]
    picked = np.random.default_rng(0).permutation(len(windows))[:30_000]
    base = _dictionary([windows[i] for i in picked], _ORDINARY_BYTES)
    own: list[bytes] = []
    for piece in toxic_pieces(toxic, ordinary):
        # The same part with a neighbouring letter or two would only fill the dictionary.
        if not any(p in piece or piece in p for p in own):
            own.append(piece)
    return base, base + b" ".join(own[::-1])[-_TOXIC_BYTES:]


class Model:
    """Two dictionaries and the weights of how often windows gain so many bytes by the toxic one."""

    def __init__(self, ordinary: bytes, toxic: bytes, weights: np.ndarray):
        self.dictionaries, self.weights, self._tools = (ordinary, toxic), weights, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    def features(self, text: str | None) -> np.ndarray:
        """Over all windows of the whole text: how many gain 1, 2, ... bytes, scaled by length, and the mean gain."""
        if self._tools is None:
            self._tools = []
            settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
            for content in self.dictionaries:
                # The last few bytes of a dictionary are never matched, so they hold nothing.
                held = zstandard.ZstdCompressionDict(content + b" " * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                held.precompute_compress(compression_params=settings)
                self._tools.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=held).compress)
        ordinary, toxic = self._tools
        windows = _windows(_plain(text))
        gains = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
        scale = len(gains) ** 0.5
        reached = [np.count_nonzero(gains >= g) / scale for g in _GAINS]
        return np.array([*reached, gains.mean() * 4, gains.clip(0).mean() * 4, 1 / scale, 1.0])

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def fit(texts: pd.DataFrame, prior: float = 0.5) -> Model:
    """Fit on ``texts`` (text, label: 1 if toxic).  With one class or none, every text scores ``prior``.

    The thresholds' weights are learned on half of the texts with dictionaries trained on the other half.
    """
    truth, raw = texts["label"].to_numpy(np.int64), [_plain(t) for t in texts["text"]]
    if len(set(truth)) < 2 or min(np.bincount(truth)) < 2:
        return Model(b"", b"", np.array([0.0] * (len(_GAINS) + 3) + [np.log(prior / (1 - prior))]))
    half = np.zeros(len(truth), np.int64)
    for label in (0, 1):
        half[truth == label] = np.arange((truth == label).sum()) % 2

    def train(part: np.ndarray) -> tuple[bytes, bytes]:
        return train_dictionaries([raw[i] for i in part if truth[i]], [raw[i] for i in part if not truth[i]])

    features = np.zeros((len(truth), len(_GAINS) + 4))
    for side in (0, 1):
        model = Model(*train(np.flatnonzero(half != side)), None)
        for i in np.flatnonzero(half == side):
            features[i] = model.features(texts["text"].iloc[i])
    return Model(*train(np.arange(len(truth))), calibrate(features, truth, prior))


def score_column(model: Model, text: Column) -> Column:
    """The model's score of each whole text, null and empty ones included."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> Model:
    """A model of ``labels.toxic``, fitted on a sample of at most ``max_rows`` labelled texts."""
    return fit(training_texts(docs, labels, "toxic", max_rows), prior=label_share(labels, "toxic"))
