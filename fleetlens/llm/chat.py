"""Format conversations for training, with a loss mask over the assistant's tokens."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.words import longs

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings with a meaning in this template or in other widely used ones; texts may not contain them as such.
CONTROLS = (START, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_TAILS = {first: "|".join(re.escape(c[1:]) for c in CONTROLS if c[0] == first) for first in "<["}
_PLAIN = re.compile("|".join(rf"(?<={re.escape(c)})(\\*)(?=(?:{tail}))" for c, tail in _TAILS.items()))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c)})\\(\\*)(?=(?:{tail}))" for c, tail in _TAILS.items()))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)

# Characters rendered and encoded at a time; longer conversations are cut between turns.
_PART_CHARS = 1 << 20
_PARTS = "conv_id long, part int, text string, token_ids array<int>, starts array<int>, ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Put a backslash inside each control string, and one more where there were some already."""
    return _PLAIN.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: m.group()[1:], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The template over (role, text) turns, and the sorted [start, end) spans of the assistant's texts."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(head + body + END)
        at += len(out[-1])
    return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens [start, end) overlap one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    # The first span that ends after the token starts is the only one that can hold the token's start.
    near = np.searchsorted(spans[:, 1], starts, side="right")
    return (near < len(spans)) & (spans[np.minimum(near, len(spans) - 1), 0] < ends)


def load_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text, to send to tasks; by default the byte-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Render and encode each conversation of ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, part, text, token_ids, starts, ends, loss_mask): the formatted text, and each token's
    id, span of characters and whether it counts for the loss.  Turns come in order of turn (null first),
    ties by role, then text; null roles and texts are empty and repeated rows are repeated turns.  The
    template's markers are single tokens, so no token reaches from a marker into a text.  A conversation
    is one part unless it is very long; it is then cut between turns, which changes no token.  The parts of
    a conversation follow each other in one partition.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Tokenizer.from_str(tokenizer)
        encoder.add_special_tokens([START, BODY, END])

        def part(conv_id, number: int, held: list[tuple[str, str]]) -> tuple:
            text, spans = render(held)
            encoded = encoder.encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            return conv_id, number, text, encoded.ids, offsets[:, 0], offsets[:, 1], loss_mask(spans, offsets[:, 0], offsets[:, 1])

        names = ["conv_id", "part", "text", "token_ids", "starts", "ends", "loss_mask"]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).assign(conv_id=longs(r[0] for r in rows))

        now, number, held, size, rows, waiting = None, 0, [], 0, [], 0
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                new = conv_id != now
                if held and (new or size > _PART_CHARS):
                    rows.append(part(now, number, held))
                    number, held, waiting, size = (0 if new else number + 1), [], waiting + size, 0
                    if waiting > _PART_CHARS:
                        yield frame(rows)
                        rows, waiting = [], 0
                now = conv_id
                held.append((role or "", text or ""))
                size += len(text or "") + 50
        if held:
            rows.append(part(now, number, held))
        yield frame(rows)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(F.col("conv_id").cast("string"), "role", "text").mapInPandas(parts, _PARTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read each conversation back from its formatted text and mask, as :func:`format_conversations` gives them.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of the turns
    (role, line break, text, line break) and of all text under the loss mask, both unescaped.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None

        def result() -> pd.DataFrame:
            conv_id, n, turns, chars, loss, size = state
            return pd.DataFrame(
                {
                    "conv_id": longs([conv_id]),
                    "n_turns": [n],
                    "turns_sha256": [turns.hexdigest()],
                    "loss_chars": [chars],
                    "loss_sha256": [loss.hexdigest()],
                    "formatted_chars": [size],
                }
            )

        done: list[pd.DataFrame] = []
        for batch in batches:
            columns = (batch[c] for c in ("part", "text", "starts", "ends", "loss_mask"))
            for conv_id, part, text, starts, ends, mask in zip(batch["conv_id"], *columns):
                if part == 0:
                    if state:
                        done.append(result())
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in _TURN.findall(text):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(body)}\n".encode("utf-8", "surrogatepass"))
                for start, end in _runs(np.asarray(starts), np.asarray(ends), np.asarray(mask, bool)):
                    learned = unescape(text[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
            if done:
                yield pd.concat(done)
                done = []
        if state:
            yield result()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(F.col("conv_id").cast("string"), "part", "text", "starts", "ends", "loss_mask").mapInPandas(digests, schema)


def _runs(starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches of text under runs of masked tokens."""
    edge = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    for first, after in zip(edge[::2], edge[1::2]):
        yield int(starts[first]), int(ends[after - 1])
