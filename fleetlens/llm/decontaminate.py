"""Find documents that hold copies of benchmark items, edited ones included."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import longs, ngram_hashes, word_hashes
from fleetlens.sources.storage import stored

# Benchmark text that one pass over the documents looks for; more is handled in further passes.
_PASS_CHARS = 16_000_000
_FILTER_BITS = 22
_HITS = "doc_id string, item int, start long, seeds array<int>, words binary, counted long, times long"


class _Seeds:
    """The word n-grams of a block of items, found in a text by their hashes."""

    def __init__(self, texts: list[str], n: int):
        self.words = [word_hashes(t, punctuation=False) for t in texts]
        grams = [ngram_hashes(w, n) for w in self.words]
        self.hash = np.concatenate([*grams, np.zeros(0, np.uint64)])
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
        self.order = np.argsort(self.hash, kind="stable")
        self.hash, self.item, self.place = (x[self.order] for x in (self.hash, self.item, self.place))
        self.vocabulary = np.unique(np.concatenate([*self.words, np.zeros(0, np.uint64)]))
        self.maybe_gram = self._filter(self.hash)
        self.maybe_word = self._filter(self.vocabulary)

    @staticmethod
    def _filter(hashes: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << _FILTER_BITS, bool)
        bits[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return bits

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in the text, seed) for every seed in it."""
        at = np.flatnonzero(self.maybe_gram[grams >> np.uint64(64 - _FILTER_BITS)])
        first, last = (np.searchsorted(self.hash, grams[at], side) for side in ("left", "right"))
        many = last - first
        seeds = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(at, many), seeds

    def count(self, words: np.ndarray, counts: np.ndarray) -> None:
        """Add how often each vocabulary word occurs; the last count is that of all words."""
        some = words[self.maybe_word[words >> np.uint64(64 - _FILTER_BITS)]]
        at = np.minimum(np.searchsorted(self.vocabulary, some), len(self.vocabulary) - 1)
        counts += np.bincount(at[self.vocabulary[at] == some], minlength=len(counts))
        counts[-1] += len(words)


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over word hashes: (score, start, end) of the best stretch of ``passage``.

    A match adds 1; a changed, missing or extra word takes 1 off.
    """
    width = len(passage)
    steps = np.arange(width + 1)
    row, begun = np.zeros(width + 1), steps.copy()
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1.0, -1.0)
        above = row[1:] - 1
        new, start = np.zeros(width + 1), steps.copy()
        taken = np.where(diagonal >= above, begun[:-1], begun[1:])
        new[1:] = np.maximum(diagonal, above)
        start[1:] = np.where(new[1:] > 0, taken, steps[1:])
        np.maximum(new, 0, out=new)
        # Extra words in the passage: each cell may continue the best one to its left, less the distance.
        reach = np.maximum.accumulate(new + steps)
        source = np.maximum.accumulate(np.where(new + steps == reach, steps, 0))
        better = reach - steps > new
        row, begun = np.where(better, reach - steps, new), np.where(better, start[source], start)
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (float(row[top]), int(begun[top]), top)
    return best


def _hits(docs: DataFrame, seeds: _Seeds, n: int) -> DataFrame:
    """Passages around seeds, one per item and alignment, and each task's counts of the items' words."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(seeds.vocabulary) + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text, punctuation=False)
                at, found = seeds.find(ngram_hashes(words, n))
                if not len(at):
                    seeds.count(words, counts)
                    continue
                outside = np.ones(len(words), bool)
                item, offset = seeds.item[found], at - seeds.place[found]
                order = np.lexsort((offset, item))
                item, offset, found = item[order], offset[order], found[order]
                # Seeds of one copy keep nearly the same offset; edits shift it by a few words.
                cut = np.flatnonzero((np.diff(item) != 0) | (np.diff(offset) > 10)) + 1
                for a, b in zip([0, *cut], [*cut, len(item)]):
                    size = len(seeds.words[item[a]])
                    start = max(0, int(offset[a]) - size // 4 - 2)
                    end = int(offset[b - 1]) + size + size // 4 + 2
                    passage, outside[start:end] = words[start:end], False
                    rows.append((doc_id, item[a], start, np.unique(found[a:b]), passage.tobytes(), None, None))
                # Copies of an item would make its own words look common.
                seeds.count(words[outside], counts)
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item", "start", "seeds", "words", "counted", "times"])
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"doc_id": None, "item": None, "start": None, "seeds": None, "words": None, "counted": seen, "times": counts[seen]})

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(search, _HITS)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 4,
    seed_chance: float = 1e-7,
    min_score: float = 0.6,
) -> DataFrame:
    """(doc_id, item_id, score, start_word, end_word) for each copy of a benchmark item in a document.

    Word n-grams of ``benchmark`` (item_id, text) are looked up in every whole document.  Those rare enough
    that their words would meet by chance at fewer than ``seed_chance`` of all positions mark a passage, judged
    by how common each word is in ``docs`` (doc_id, text) outside such passages; so copies of an item, however many, do
    not make its n-grams common.  The passage is aligned with the item, and its score is the alignment's as a
    share of the item's words.  Case and punctuation do not count.

    Items of fewer than ``seed_words`` words, empty and null texts match nothing.  Repeated documents or items
    give repeated rows.  Benchmarks of any size are handled in blocks, with one pass over the documents each.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / _PASS_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [
        _contaminated(docs, benchmark.filter(block == b).select("item_id", "text").collect(), seed_words, seed_chance, min_score)
        for b in range(blocks)
    ]
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return everything


def _contaminated(docs: DataFrame, items: list, n: int, seed_chance: float, min_score: float) -> DataFrame:
    seeds = _Seeds([r["text"] or "" for r in items], n)
    hits = stored(_hits(docs, seeds, n), "seed-hits")
    counts = np.zeros(len(seeds.vocabulary) + 1)
    for row in hits.filter("counted IS NOT NULL").groupBy("counted").agg(F.sum("times").alias("times")).collect():
        counts[row["counted"]] = row["times"]
    share = counts / max(1, counts[-1])
    chances = [share[np.searchsorted(seeds.vocabulary, words)] for words in seeds.words if len(words) >= n]
    products = [np.lib.stride_tricks.sliding_window_view(c, n).prod(axis=1) for c in chances]
    rare = np.concatenate([*products, np.zeros(0)])[seeds.order] < seed_chance
    item_words, item_ids = seeds.words, [r["item_id"] for r in items]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, known = [], {}
            for doc_id, item, start, found, passage in batch.itertuples(index=False, name=None):
                if not rare[found].any():
                    continue
                if (item, passage) not in known:
                    known[item, passage] = align(np.frombuffer(passage, np.uint64), item_words[item])
                points, first, last = known[item, passage]
                points /= len(item_words[item])
                if points >= min_score:
                    rows.append((doc_id, item_ids[item], points, start + first, start + last))
            frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "start_word", "end_word"])
            yield frame.assign(doc_id=longs(r[0] for r in rows), item_id=longs(r[1] for r in rows))

    passages = hits.filter("counted IS NULL").select("doc_id", "item", "start", "seeds", "words")
    return passages.mapInPandas(score, "doc_id long, item_id long, score double, start_word long, end_word long")


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a copy of a benchmark item; all columns stay as they are.

    Documents without an id cannot be told apart: all of them go if one holds a copy.
    """
    bad = contaminated(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["doc_id"]), "left_anti")
