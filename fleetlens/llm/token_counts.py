"""Count the tokens of whole texts exactly as a tokenizer gives them, however long the texts are."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

# Characters encoded at a time, and how far neighbouring chunks of a long text overlap at first.
_CHUNK, _OVERLAP = 1 << 16, 1 << 10
# A tokenizer looks no farther ahead than this to end a word or find a special string.
_MARGIN = 64
# Words remembered by a task before it starts anew.
_WORDS = 1 << 20


def load_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text, to send to tasks; by default the lower-casing word BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _stands_alone(letter: str) -> bool:
    """Whether normalization never joins a character to the one before it."""
    return unicodedata.category(letter)[0] != "M" and not "ᅠ" <= letter <= "ᇿ"


def _offsets(encoded: Encoding) -> np.ndarray:
    """Where each token begins."""
    return np.fromiter((start for start, _ in encoded.offsets), np.int64)


class Chunk:
    """The encoding of text[start:end]: how many tokens it has, and where its words begin."""

    def __init__(self, encoder: Tokenizer, text: str, start: int, end: int):
        encoded = encoder.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in encoded.word_ids], np.int64)
        self.start, self.end, self.tokens = start, min(end, len(text)), len(words)
        # The number of tokens before each word, and the word's place in the text.
        self.before = np.flatnonzero(np.diff(words, prepend=-2))
        self.places = start + _offsets(encoded)[self.before]


def long_count(encoder: Tokenizer, text: str, chunk: int = _CHUNK, overlap: int = _OVERLAP) -> int:
    """The number of tokens of ``text``, encoded in overlapping chunks of about ``chunk`` characters.

    Chunks are spliced where a word begins in both.  There the first is right up to that word, since it was right
    where it began and a tokenizer looks ahead only a little; and how a text goes on from the start of a word
    doesn't depend on what stands before it.  Without such a place the overlap widens, in the end to both chunks.
    """
    total = used = 0
    left, wide = Chunk(encoder, text, 0, chunk), overlap
    while left.end < len(text):
        start = max(left.start, left.end - wide)
        right = Chunk(encoder, text, start, left.end + chunk if start > left.start else left.end + wide)
        inside = (left.places >= start + _MARGIN) & (left.places <= left.end - _MARGIN) & (left.before >= used)
        for place, before in zip(left.places[inside], left.before[inside]):
            at = np.searchsorted(right.places, place)
            if at < len(right.places) and right.places[at] == place and _stands_alone(text[place]):
                total += int(before) - used
                left, used, wide = right, int(right.before[at]), overlap
                break
        else:
            if start == left.start:
                # One word fills the whole chunk; both begin at the same place, so the longer one takes over.
                left = right
            wide *= 2
    return total + left.tokens - used


def splits_at_spaces(encoder: Tokenizer) -> bool:
    """Whether white space only separates words, so each word has the same tokens wherever it stands."""

    def ids(text: str) -> list[int]:
        return encoder.encode(text, add_special_tokens=False).ids

    return ids(" a \t b\n\nab  a ") == ids("a") + ids("b") + ids("ab") + ids("a")


class Counter:
    """Counts tokens of many texts; words that a tokenizer treats alone are encoded once and remembered."""

    def __init__(self, tokenizer: str, chunk: int = _CHUNK, overlap: int = _OVERLAP):
        self.encoder, self.chunk, self.overlap = Tokenizer.from_str(tokenizer), chunk, overlap
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.alone, self.known = splits_at_spaces(self.encoder), {}

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each whole text; 0 for null."""
        return [self._count(text) for text in self._prepared(texts)]

    def _prepared(self, texts: Iterable[str | None]) -> Iterator[str]:
        """The texts, a few at a time, once all of their words are known."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > self.chunk:
                self._learn(held)
                yield from held
                held, size = [], 0
        self._learn(held)
        yield from held

    def _learn(self, texts: list[str]) -> None:
        if not self.alone:
            return
        if len(self.known) > _WORDS:
            self.known = {}
        words = {w for text in texts if len(text) <= self.chunk for w in text.split(" ")}
        new = [w for w in words if w not in self.known]
        # One call for many words is far faster than one for each.
        encoded = self.encoder.encode(" ".join(new), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in new])
        self.known.update(zip(new, np.bincount(np.searchsorted(ends, _offsets(encoded), "right"), minlength=len(new)).tolist()))

    def _count(self, text: str) -> int:
        if len(text) > self.chunk:
            return long_count(self.encoder, text, self.chunk, self.overlap)
        if not self.alone:
            return len(self.encoder.encode(text, add_special_tokens=False).ids)
        return sum(map(self.known.__getitem__, text.split(" ")))


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of each whole text, without tokens that a tokenizer adds around it.

    Special strings inside a text count as the tokenizer's default has them.  Null and empty texts have 0 tokens.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(tokenizer)
        for texts in batches:
            yield pd.Series(counter.counts(texts), dtype="int64")

    return counted(text)
