"""Find personal data by patterns, and more of it by the contexts in which those finds stand."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.storage import stored

KINDS = ("email", "ip", "card", "phone")

# The plain forms are
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+      ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([\x20-]?[0-9])+                                  phone \+[0-9][\x20().0-9-]+[0-9]
# Long runs of digits or letters would make two of them quadratic, so an IP address starts at the start of a
# run of digits, and an email is found by its @ and then extended to the left.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Words that could be an identifier: those with a digit or an @.
_CANDIDATE = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_SHORTEST = 5
_EDGES = "\"'`.,;:!?()[]{}<>*#$%&|"

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[Span]:
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free, "email"


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of every email, IP address, card number and phone number, by start, then kind.

    Matches of a kind are the leftmost ones that do not overlap.  Addresses need parts up to 255, cards 14 to
    19 digits that pass the Luhn test and phones 10 to 15 digits; other matches are dropped, and not tried again.
    """
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m.group())) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _mentions(text: str, spans: list[Span]) -> list[tuple[int, int, str | None, str, list[str]]]:
    """(start, end, kind, value, contexts) of each plain find, and with kind null of other words with a digit or @.

    The contexts are the word before and the word after, lower-cased, without signs at their edges.
    """
    taken: list[tuple[int, int, str | None]] = list(spans)
    ends, at = sorted(spans), 0
    for m in _CANDIDATE.finditer(text):
        while at < len(ends) and ends[at][1] <= m.start():
            at += 1
        if at < len(ends) and ends[at][0] < m.end():
            continue
        word = m.group()
        start, end = m.start() + len(word) - len(word.lstrip(_EDGES)), m.start() + len(word.rstrip(_EDGES))
        if end - start >= _SHORTEST:
            taken.append((start, end, None))
    out = []
    for start, end, kind in taken:
        before, after = text[max(0, start - 60) : start].split(), text[end : end + 60].split()
        contexts = [("<", before[-1] if before else ""), (">", next((w for w in after if w.strip(_EDGES)), ""))]
        contexts = [side + w.strip(_EDGES).lower() for side, w in contexts]
        out.append((start, end, kind, text[start:end], [c for c in contexts if len(c) > 1]))
    return out


_SPANS = "array<struct<start:long,end:long,kind:string>>"
_FOUND = (
    f"doc_id string, text_hash long, row long, base {_SPANS},"
    " mentions array<struct<start:long,end:long,kind:string,value:string,contexts:array<string>>>"
)


def _search(docs: DataFrame) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *ids, text in batch.itertuples(index=False, name=None):
                spans = plain_spans(text or "")
                rows.append((*ids, spans, _mentions(text or "", spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "row", "base", "mentions"])

    row = F.monotonically_increasing_id().alias("row")
    return docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_hash"), row, "text").mapInPandas(search, _FOUND)


def learned_contexts(mentions: DataFrame, rounds: int = 3, min_score: float = 0.8, min_values: int = 10) -> DataFrame:
    """(context, kind, score): the words before or after which identifiers of one kind stand.

    ``mentions`` has (kind or null, value, contexts).  Values found by their form are sure; others start
    without confidence.  In each round a context scores, kind by kind, the mean confidence over its distinct
    values, and a value takes the score of its best context.  Contexts with at least ``min_values`` values and
    ``min_score`` in the last round are returned, each with its best kind.
    """
    links = stored(
        mentions.select("kind", "value", F.explode("contexts").alias("context")).groupBy("context", "value").agg(F.max("kind").alias("kind")),
        "contexts",
    )
    sizes = links.groupBy("context").agg(F.count("*").alias("size"), F.count("kind").alias("sure"))
    # A context that holds no sure value and shares none of its values with one that does stays at 0.
    sizes = stored(sizes.filter(F.col("size") >= min_values), "sizes")
    sure = links.filter("kind IS NOT NULL").select("context", "kind", F.lit(1.0).alias("confidence"))
    unsure = links.filter("kind IS NULL").select("context", "value")
    scored = sure
    for turn in range(rounds):
        contexts = stored(
            scored.groupBy("context", "kind").agg(F.sum("confidence").alias("sum")).join(sizes, "context")
            .select("context", "kind", (F.col("sum") / F.col("size")).alias("score")),
            "scores",
        )
        if turn < rounds - 1:
            values = unsure.join(contexts, "context").groupBy("value", "kind").agg(F.max("score").alias("confidence"))
            scored = sure.union(unsure.join(values, "value").select("context", "kind", "confidence"))
    best = F.max(F.struct("score", "kind")).alias("best")
    good = contexts.filter(F.col("score") >= min_score).groupBy("context").agg(best)
    return good.select("context", "best.kind", "best.score")


def personal_data(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, text_hash, base, spans) for every row of ``docs`` (doc_id, text).

    ``base`` lists what :func:`plain_spans` finds.  ``spans`` adds the words with a digit or an @ that stand in
    one of the :func:`learned_contexts` of these documents, under its kind.  Both are arrays of (start, end,
    kind) in code points, sorted by start, then kind.  Null and empty texts have none.
    """
    found = stored(_search(docs), "personal")
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    contexts = learned_contexts(mentions, **options)
    new = (
        mentions.filter("kind IS NULL")
        .select("row", "start", "end", F.explode("contexts").alias("context"))
        .join(contexts, "context")
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("score", "kind")).alias("best"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "best.kind")).alias("new"))
    )
    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(
        F.transform(
            F.concat("base", F.coalesce("new", F.array().cast(_SPANS))),
            lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("place"), s["end"], s["kind"]),
        )
    )
    spans = F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.join(new, "row", "left").select(F.col("doc_id").cast("long"), "text_hash", "base", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each personal detail in ``text`` replaced by its kind in brackets, as in [email].

    Overlapping spans are replaced as one, under the first one's kind.  Other columns and null texts stay.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for span in found if found is not None else ():
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    found = personal_data(docs, **options).filter(F.size("spans") > 0).groupBy("text_hash").agg(F.first("spans").alias("spans"))
    joined = docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left")
    text = F.when(found["spans"].isNull(), docs["text"]).otherwise(masked(docs["text"], found["spans"]))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
