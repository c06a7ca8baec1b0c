"""Align the tokens that two tokenizers give the same texts, and count over all texts which tokens meet."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm.words import longs
from fleetlens.sources.storage import stored

# Between two words with one space neither tokenizer has a token that reaches across.
_BETWEEN = re.compile(r"(?<=[^ ]) (?=\S)")
_BLOCK = 1 << 12
# Characters aligned at a time, and words remembered by a task before it starts anew.
_CHARS, _WORDS = 1 << 20, 1 << 20
# At most so many pairs are common enough to be sent to every task.
_COMMON = 1 << 20
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many values of the sorted ``long`` are below each value of the sorted ``short``.

    The search goes on from the last find: steps that double reach past a block of values, then a binary search
    places them.
    """
    places, low = np.zeros(len(short), np.int64), 0
    for at in range(0, len(short), _BLOCK):
        block, step = short[at : at + _BLOCK], _BLOCK
        while low + step < len(long) and long[low + step] < block[-1]:
            step *= 2
        places[at : at + _BLOCK] = low + np.searchsorted(long[low : low + step + 1], block)
        low = int(places[min(at + _BLOCK, len(short)) - 1])
    return places


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two cuts of the same bytes, each given by the sorted ends of its tokens.

    Returns the tokens of a and of b that end together, which cut both into groups, and the pairs of tokens that overlap.
    """
    if len(a) > len(b):
        ends_b, ends_a, link_b, link_a = align(b, a)
        return ends_a, ends_b, link_a, link_b
    last = gallop(a, b)
    together = b[last] == a
    # A token begins where the one before it ended, so the difference of their ranks is the range it overlaps.
    first = np.concatenate([np.zeros(1, np.int64), (last + together)[:-1]])[: len(a)]
    count = last - first + 1
    link_a = np.repeat(np.arange(len(a)), count)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(count) - count - first, count)
    return np.flatnonzero(together), last[together], link_a, link_b


def byte_tokens(tokenizer: str) -> list[bytes]:
    """What each id of a byte-level tokenizer file stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return tokens


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """What each id of a sentence-piece model stands for."""
    ids = range(model.get_piece_size())
    return [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]


class _Side:
    """One tokenizer's ids of the words met so far, one after another."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.sizes = np.array(tokens, object), np.array([len(t) for t in tokens], np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def spells(self, ids: list[int], raw: bytes) -> bool:
        return b"".join(self.tokens[ids]) == raw

    def add(self, ids: list[int], ends: np.ndarray) -> None:
        """Remember the ids of words that end at these bytes."""
        last = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")
        self.starts = np.concatenate([self.starts, len(self.ids) + last])
        self.ids = np.concatenate([self.ids, np.array(ids, np.int64)])

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words, and how many each has."""
        count = self.starts[words + 1] - self.starts[words]
        return self.ids[np.arange(count.sum()) + np.repeat(self.starts[words] - np.cumsum(count) + count, count)], count


class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and a sentence-piece model (b) and aligns their tokens."""

    def __init__(self, a: str, b: bytes):
        self.encoder, self.model = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.encoder.encode_special_tokens = True
        pieces = piece_tokens(self.model)
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("the sentence-piece model has pieces that reach across words")
        self.a, self.b, self.known = _Side(byte_tokens(a)), _Side(pieces), {}
        self.shown = {end: np.array([f"{i}{end}" for i in range(max(len(self.a.sizes), len(pieces)))], object) for end in ",|;"}

    def _learn(self, words: list[str]) -> None:
        """Encode new words together; a word that either tokenizer doesn't spell as it stands gets number -1."""
        if not words:
            return
        text = " ".join(words)
        raw = f" {text}".encode("utf-8", "surrogatepass")
        a, b = self.encoder.encode(f" {text}", add_special_tokens=False).ids, self.model.encode(text)
        if self.a.spells(a, raw) and self.b.spells(b, raw):
            ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words])
            self.known.update(zip(words, range(len(self.a.starts) - 1, len(self.a.starts) - 1 + len(words))))
            self.a.add(a, ends)
            self.b.add(b, ends)
        elif len(words) == 1:
            self.known[words[0]] = -1
        else:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])

    def rows(self, texts: list[str]) -> pd.DataFrame:
        """One row for each text, with the columns of :func:`aligned` but doc_id."""
        if len(self.known) > _WORDS:
            self.known = {}
            self.a.forget()
            self.b.forget()
        words = [_BETWEEN.split(t) if t else [] for t in texts]
        new = [w for w in set(chain.from_iterable(words)) if w not in self.known]
        # Outer spaces of a text would run into the next word's.
        edged = [w for w in new if w[0].isspace() or w[-1] == " "]
        self._learn(list(set(new).difference(edged)))
        for word in edged:
            self._learn([word])
        numbers = [np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) for w in words]
        numbers = [n if len(n) and n.min() >= 0 else n[:0] for n in numbers]
        text_of = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        flat = np.concatenate([np.zeros(0, np.int64), *numbers])
        (ids_a, count_a), (ids_b, count_b) = self.a.of(flat), self.b.of(flat)
        text_a, text_b = np.repeat(text_of, count_a), np.repeat(text_of, count_b)
        ends = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        last_a, last_b, link_a, link_b = align(*ends) if len(ids_a) else (flat,) * 4

        def per_text(of: np.ndarray) -> np.ndarray:
            return np.bincount(of, minlength=len(texts))

        n_a, n_b = per_text(text_a), per_text(text_b)
        size = len(self.b.sizes)
        keys, times = np.unique((text_a[link_a] * len(self.a.sizes) + ids_a[link_a]) * size + ids_b[link_b], return_counts=True)
        owner, pairs = np.divmod(keys, len(self.a.sizes) * size)
        cuts = np.cumsum(per_text(owner))[:-1]
        return pd.DataFrame(
            {
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": per_text(text_a[last_a]),
                "n_links": per_text(text_a[link_a]),
                "groups": self._written(ids_a, ids_b, last_a, last_b, np.cumsum(n_a + n_b)),
                "pairs": np.split(pairs, cuts),
                "times": np.split(times.astype(np.int32), cuts),
            }
        )

    def _written(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(ids_a) + len(ids_b), object)
        # A group's tokens follow all tokens of earlier groups, those of a before those of b.
        for ids, last, mark, others in ((ids_a, last_a, "|", np.concatenate([[0], last_b + 1])[:-1]), (ids_b, last_b, ";", last_a + 1)):
            shown = self.shown[","][ids]
            shown[last] = self.shown[mark][ids[last]]
            out[np.arange(len(ids)) + np.repeat(others, np.diff(last, prepend=-1))] = shown
        return ["".join(out[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends)]


def load_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level tokenizer file and the sentence-piece model in ``folder``, by default TOKENIZER_DIR, to send to tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def vocabulary_size(model: bytes) -> int:
    """The number of ids of a sentence-piece model."""
    return SentencePieceProcessor(model_proto=model).get_piece_size()


def aligned(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """Align both tokenizers' tokens of each row's whole text in ``docs`` (doc_id, text).

    Returns doc_id, the numbers of tokens (n_a, n_b), of groups that end together and of overlapping pairs (n_links),
    the groups' ids as ``a1,a2|b1;a3|b2,b3``, and each id pair (a id x vocabulary of b + b id) with its times.
    Texts are encoded with one space before them; special strings in them are plain text.  Null and empty texts and
    those that a tokenizer can't spell byte for byte have no tokens.  Repeated rows and null ids stay.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(a, b)
        for batch in batches:
            texts = batch["text"].fillna("")
            part = texts.str.len().cumsum() // _CHARS
            for _, few in texts.groupby(part):
                found = aligner.rows(few.tolist())
                found.insert(0, "doc_id", longs(batch["doc_id"][few.index]))
                yield found

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(rows, _ALIGNED)


def with_corpus_counts(found: DataFrame, vocabulary: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored rows of :func:`aligned`, in place of pairs and times.

    A pair's count is the number of links that hold it in all texts.  ``count_sum`` adds it up over a row's links, and
    ``n_best`` counts the links whose pair is the most frequent one of its b id (of ``vocabulary`` ids), ties included.

    Pairs that make up more than a set share of all links are few, whatever the corpus, and go to every task; only
    the rest is shuffled to meet its counts.
    """
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = found.select("row", "times", F.posexplode("pairs").alias("at", "pair")).select("row", "pair", F.col("times")[F.col("at")].alias("n"))
    counts = stored(links.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    best = counts.groupBy((F.col("pair") % vocabulary).alias("b")).agg(F.max("count").alias("best"))
    rated = counts.join(F.broadcast(best), F.col("pair") % vocabulary == F.col("b")).select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") > total / _COMMON
    common = F.broadcast(rated.filter(frequent))
    rare = links.join(common, "pair", "left_anti").join(rated.filter(~frequent), "pair")
    sums = links.join(common, "pair").unionByName(rare.select("pair", "row", "n", "count", "is_best")).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    zero = {"n_best": 0, "count_sum": 0}
    return found.drop("pairs", "times").join(sums, "row", "left").fillna(zero).drop("row")
