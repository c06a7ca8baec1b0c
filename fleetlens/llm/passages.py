"""Find passages that near-duplicate passages of other documents, wherever they stand in a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.mixing import word_count
from fleetlens.llm.words import mix, ngram_hashes, word_hashes
from fleetlens.sources.storage import stored

_SEEDS = mix(np.arange(1, 65, dtype=np.uint64))
# Sorted starts of runs of as many words, joined where they touch.
_MERGED = """
aggregate(starts, cast(array() as array<struct<start:long,end:long>>), (done, s) ->
  if(size(done) > 0 and try_element_at(done, -1).end >= s,
     concat(slice(done, 1, size(done) - 1), array(named_struct('start', try_element_at(done, -1).start, 'end', s + {words}L))),
     concat(done, array(named_struct('start', s, 'end', s + {words}L)))))
"""
_WINDOWS = "value long, text_hash long, anchor long, around long, part long"
# Texts looked at for values so common that their windows are dealt over many tasks, and the share that makes them so.
_SAMPLE_TEXTS = 1000
_COMMON_SHARE = 0.01
_PARTS = 256
# An odd number and its inverse modulo 2^64, for hashes of runs by differences of running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes that a task may use at a time to count texts.
_COUNT_BYTES = 1 << 26
_FEW_SLICES = 50


def compact_windows(values: np.ndarray, least: int) -> list[tuple[int, int, int, int]]:
    """(value, anchor, start, end) of the compact windows of one min-hash over a sequence.

    Every run of at least ``least`` values inside [start, end) that holds the anchor has the anchor's value as its
    minimum.  The windows are the nodes of the sequence's Cartesian tree that span ``least`` values or more.
    Equal minima less than ``least`` apart share one node, so repetitive texts do not add windows.
    """
    if len(values) < least:
        return []
    order = np.argsort(values, kind="stable")
    lowest = np.empty(len(values), np.int64)
    lowest[order] = np.arange(len(values))
    # The lowest rank in each run of ``least`` values, from runs of doubling width.  These are the minima of wide nodes.
    width = 1
    while width < least:
        step = min(width, least - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    places = order[lowest[np.append(True, lowest[1:] != lowest[:-1])]]
    # Each minimum with the first and the last place in a row that holds it.
    nodes: list[list[int]] = []
    for value, place in zip(values[places].tolist(), places.tolist()):
        if nodes and nodes[-1][0] == value:
            nodes[-1][2] = place
        else:
            nodes.append([value, place, place])
    # The tree is built from left to right: a smaller value ends the nodes before it that are still open.
    found, open_nodes = [], []
    for value, first, last in [*nodes, [-1, len(values), 0]]:
        while open_nodes and open_nodes[-1][0] > value:
            low, anchor, _, start = open_nodes.pop()
            found.append((low, anchor, start, first))
        start = 0
        if open_nodes:
            before = open_nodes[-1]
            start = before[3] if before[0] == value else before[2] + 1
        open_nodes.append((value, first, last, start))
    return found


def run_hashes(shingles: np.ndarray, anchors: np.ndarray, least: int) -> np.ndarray:
    """A hash of the shingles that runs of ``least`` around each anchor can reach, and of the anchor's place in them."""
    first, last = np.maximum(0, anchors - least + 1), np.minimum(len(shingles), anchors + least)
    powers = np.full((2, len(shingles)), np.array([[_BASE], [_INVERSE]], np.uint64))
    powers[:, 0] = 1
    powers = np.multiply.accumulate(powers, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles) * powers[0], dtype=np.uint64)])
    place = ((anchors - first) * 2 * least + last - first).astype(np.uint64)
    return mix((sums[last] - sums[first]) * powers[1][first] ^ mix(place))


def _window_rows(docs: DataFrame, hashes: int, shingle_words: int, least: int, common: np.ndarray) -> DataFrame:
    """The compact windows of all texts.  ``part`` deals those of the ``common`` values over many tasks; others have part 0."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            parts = [np.zeros((4, 0), np.int64)]
            for text_hash, text in zip(batch["text_hash"], batch["text"]):
                if text_hash in seen:
                    continue
                seen.add(text_hash)
                shingles = ngram_hashes(word_hashes(text), shingle_words)
                if len(shingles) < least:
                    continue
                found = [w[:2] for seed in _SEEDS[:hashes] for w in compact_windows(mix(shingles ^ seed), least)]
                value, anchor = np.array([w[0] for w in found], np.uint64).view(np.int64), np.array([w[1] for w in found], np.int64)
                around = run_hashes(shingles, anchor, least).view(np.int64)
                parts.append(np.stack([value, np.full(len(found), text_hash), anchor, around]))
            rows = pd.DataFrame(dict(zip(("value", "text_hash", "anchor", "around"), np.concatenate(parts, axis=1))))
            yield rows.assign(part=np.where(np.isin(rows["value"], common), 1 + rows["text_hash"] % _PARTS, 0))

    return docs.select("text_hash", "text").mapInPandas(windows, _WINDOWS)


def _common_values(docs: DataFrame, rows: int, hashes: int, shingle_words: int, least: int) -> np.ndarray:
    """Min-hash values that many texts of a sample share.  They only decide how the work is dealt, never the result."""
    every = max(1, rows // _SAMPLE_TEXTS)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    texts = _window_rows(sample, hashes, shingle_words, least, np.zeros(0, np.int64)).groupBy("value").agg(
        F.count_distinct("text_hash").alias("texts")
    )
    common = texts.filter(F.col("texts") >= max(2, int(_COMMON_SHARE * min(rows, _SAMPLE_TEXTS)))).select("value")
    return common.toPandas()["value"].to_numpy(np.int64)


def _shared_windows(docs: DataFrame, rows: int, hashes: int, shingle_words: int, least: int) -> DataFrame:
    """The windows whose value stands in two texts or more: most stand in one only and go before anything is stored."""
    common = _common_values(docs, rows, hashes, shingle_words, least)
    dealt = _window_rows(docs, hashes, shingle_words, least, common).repartition("value", "part")
    same = Window.partitionBy("value", "part")
    met = dealt.select("*", F.min("text_hash").over(same).alias("low"), F.max("text_hash").over(same).alias("high"))
    return met.filter("part > 0 OR low < high").select("value", "part", "text_hash", "anchor", "around").distinct().drop("part")


def _slices(docs: DataFrame, wanted: DataFrame, shingle_words: int, least: int) -> DataFrame:
    """The shingles around each wanted (first_id, text_hash, value, around, anchor), and the anchor's place in them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, windows in zip(batch["text"], batch["windows"]):
                shingles = ngram_hashes(word_hashes(text), shingle_words).astype(np.uint32)
                for value, around, anchor in windows:
                    first = max(0, anchor - least + 1)
                    rows.append((value, around, anchor - first, shingles[first : anchor + least].tobytes()))
            yield pd.DataFrame(rows, columns=["value", "around", "lead", "shingles"])

    windows = wanted.groupBy("first_id", "text_hash").agg(F.collect_list(F.array("value", "around", "anchor")).alias("windows"))
    same = docs["doc_id"].eqNullSafe(windows["first_id"]) & (docs["text_hash"] == windows["text_hash"])
    found = docs.join(windows, same).select("text", "windows")
    return found.mapInPandas(cut, "value long, around long, lead long, shingles binary")


def best_overlap(a: np.ndarray, at_a: int, b: np.ndarray, at_b: int, least: int) -> tuple[float, int, int]:
    """(similarity, start in a, start in b) of the two most alike runs of ``least`` shingles around an anchor.

    The runs hold the anchor at the same place, give or take a word, and agree in most places.
    """
    best = (0.0, 0, 0)
    for shift in (0, -1, 1):
        # Runs of a against the runs of b that start as far from the anchor, plus the shift.
        lead = at_b - at_a + shift
        low, high = max(0, -lead, at_a - least + 1), min(len(a), len(b) - lead, at_a + least)
        if high - low < least:
            continue
        same = np.concatenate([[0], np.cumsum(a[low:high] == b[low + lead : high + lead])])
        start = low + int((same[least:] - same[:-least]).argmax())
        left, right = set(a[start : start + least].tolist()), set(b[start + lead : start + lead + least].tolist())
        score = len(left & right) / len(left | right)
        if score > best[0]:
            best = (score, start, start + lead)
            if score == 1.0:
                break
    return best


def _fullest_run(marks: np.ndarray, least: int) -> np.ndarray:
    """The most marks in ``least`` columns on end of each row, whose first column is empty."""
    sums = marks.cumsum(axis=1, dtype=np.int32)
    return (sums[:, least:] - sums[:, :-least]).max(axis=1)


def alike_slices(
    slices: list[np.ndarray], leads: list[int], least: int, min_similarity: float
) -> list[tuple[int, int, int]]:
    """(slice, first slice of its family, start of the run found, counted from the anchor) for slices with others alike.

    The anchor stands at ``leads`` in each slice.  A family holds all slices that verified overlaps connect.
    """
    found: list[tuple[int, int, int]] = []
    if len(slices) == 2:
        score, start, other = best_overlap(slices[0], leads[0], slices[1], leads[1], least)
        return [(0, 0, start - leads[0]), (1, 0, other - leads[1])] if score >= min_similarity else found
    # Two runs this similar differ in so many shingles at most, so they agree in one of any ``lost + 1`` places.
    lost = least - int(np.ceil(2 * least * min_similarity / (1 + min_similarity) - 1e-9))
    step = least // 2 // (lost + 1)
    # Every run around the anchor reaches half its length to one side.
    out = least // 2 - step * np.arange(lost + 1) if step else np.zeros(1, np.int64)
    places = least + np.unique([out, -out])
    # Each slice with its anchor in column ``least``; numbers of its own fill the rest.
    table = np.repeat(-1 - np.arange(len(slices)), 2 * least + 1).reshape(len(slices), -1)
    for i, (shingles, lead) in enumerate(zip(slices, leads)):
        table[i, least - lead : least - lead + len(shingles)] = shingles
    unseen = np.arange(len(slices))
    if len(slices) > _FEW_SLICES:
        # A phrase shorter than a passage may stand in very many texts.  Only slices that share nearly all of some
        # run with others, whichever, can have a similar one; this takes no comparison of each with each.
        shared = np.zeros((len(slices), 2 * least), bool)
        for place in range(1, 2 * least):
            near = table[:, place - 1 : place + 2]
            _, code, count = np.unique(near, return_inverse=True, return_counts=True)
            shared[:, place] = count[code.reshape(near.shape)[:, 1]] > (near == near[:, 1:2]).sum(axis=1)
        unseen = np.flatnonzero(_fullest_run(shared, least) >= least - lost)
    while len(unseen):
        root, unseen = unseen[0], unseen[1:]
        waiting = [root]
        while waiting and len(unseen):
            i = waiting.pop()
            near = np.zeros(len(unseen), bool)
            for shift in (-1, 0, 1):
                near |= (table[unseen[:, None], places + shift] == table[i, places]).any(axis=1)
            near = unseen[near]
            same = np.zeros((len(near), 2 * least), bool)
            for shift in (0, 1, 2):
                same[:, 1:] |= table[near, shift : shift + 2 * least - 1] == table[i, 1:-1]
            met = []
            for j in near[_fullest_run(same, least) >= least - lost]:
                score, start, other = best_overlap(slices[i], leads[i], slices[j], leads[j], least)
                if score >= min_similarity:
                    found += [(int(i), int(root), start - leads[i]), (int(j), int(root), other - leads[j])]
                    met.append(j)
            waiting += met
            unseen = np.setdiff1d(unseen, met, assume_unique=True) if met else unseen
    return found


def count_partners(texts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, number of other texts in any of its groups), given one text and group per membership."""
    names, text = np.unique(texts, return_inverse=True)
    group = np.unique(groups, return_inverse=True)[1]
    order = np.argsort(text, kind="stable")
    firsts = np.searchsorted(text[order], np.arange(len(names)))
    total = np.zeros(len(names), np.int64)
    # One bit for each text of a stretch; a text's groups are united bit by bit.
    width = 8 * max(1, min(-(-len(names) // 8), _COUNT_BYTES // len(text)))
    for low in range(0, len(names), width):
        inside = (text >= low) & (text < low + width)
        bits = np.zeros((group.max() + 1, width // 8), np.uint8)
        at = text[inside] - low
        np.bitwise_or.at(bits, (group[inside], at // 8), (1 << (at % 8)).astype(np.uint8))
        total += np.bitwise_count(np.bitwise_or.reduceat(bits[group[order]], firsts)).sum(axis=1, dtype=np.int64)
    return names, total - 1


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each key's rows, from batches sorted by it."""
    held: list[dict[str, np.ndarray]] = []

    def whole() -> dict[str, np.ndarray]:
        return {name: np.concatenate([part[name] for part in held]) for name in held[0]} if len(held) > 1 else held[0]

    for batch in batches:
        if not len(batch):
            continue
        columns = {name: batch[name].to_numpy() for name in batch}
        edges = [0, *(np.flatnonzero(np.diff(columns[key])) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            part = {name: column[start:end] for name, column in columns.items()}
            if held and held[0][key][0] != part[key][0]:
                yield whole()
                held = []
            held.append(part)
    if held:
        yield whole()


def _tied(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: each text to its smallest partner, and its other partners to that one.

    A text has no more partners on this side than windows of its own, so no group is large.
    """
    smallest = F.min("b").over(Window.partitionBy("a"))
    ties = links.select("a", "b").distinct().select("a", "b", smallest.alias("low"))
    others = ties.filter("b != low").select(F.col("b").alias("a"), "low")
    return ties.select("a", "low").union(others).distinct().withColumnRenamed("low", "b")


def repeated_passages(
    docs: DataFrame, passage_words: int = 50, shingle_words: int = 5, min_similarity: float = 0.8, hashes: int = 4
) -> DataFrame:
    """(doc_id, class_id, links, passages) for each row of ``docs`` (doc_id, text) that shares a passage with another.

    A passage is a run of ``passage_words`` words whose shingles of ``shingle_words`` words have a Jaccard similarity of
    at least ``min_similarity`` with those of a run in another document.  ``passages`` lists the word ranges
    found (start, end), ``links`` counts the other texts, copies once, that hold one of them in the same or a similar
    form, and class_id is the smallest doc_id that shared passages reach.  Exact copies of a text form one class whatever its length in words over
    ``passage_words``; shorter, empty and null texts are never returned.

    Compact windows of ``hashes`` min-hashes meet where texts share a shingle that is the minimum of a whole
    passage.  Windows with the same words around them hold one passage; of those that differ, every one is compared
    with all others that it may resemble, until each family of similar passages is complete.
    """
    least = passage_words - shingle_words + 1
    hashed = docs.filter("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    ids = stored(hashed.select("doc_id", "text_hash", word_count(F.col("text")).alias("words")), "text-ids")
    texts = ids.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.max("words").alias("words"), F.count("*").alias("copies"))
    texts = stored(texts.filter(F.col("words") >= passage_words), "texts")
    windows = stored(_shared_windows(hashed, ids.count(), hashes, shingle_words, least), "windows")
    sample = F.min(F.struct("text_hash", "anchor")).alias("sample")
    runs = windows.groupBy("value", "around").agg(sample, F.max("text_hash").alias("last"))
    met = runs.groupBy("value").agg(F.count("*").alias("runs"), F.min("sample.text_hash").alias("low"), F.max("last").alias("high"))
    runs = runs.join(met.filter("low < high").select("value", "runs"), "value")
    runs = stored(runs.select("value", "around", "sample.text_hash", "sample.anchor", (F.col("sample.text_hash") < F.col("last")).alias("shared"), "runs"), "runs")
    differing = runs.filter("runs > 1").select("value", "around", "text_hash", "anchor")
    compared = _slices(hashed, differing.join(texts.select("text_hash", "first_id"), "text_hash"), shingle_words, least)

    def families(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for group in _groups(batches, "value"):
            # A repeated row of a document repeats its slices.
            first = np.append(True, group["around"][1:] != group["around"][:-1])
            around = group["around"][first]
            parts = [np.frombuffer(x, np.uint32) for x in group["shingles"][first]]
            for i, root, start in alike_slices(parts, group["lead"][first].tolist(), least, min_similarity):
                rows.append((group["value"][0], around[i], around[root], start))
        yield pd.DataFrame(rows, columns=["value", "around", "family", "start"], dtype=np.int64)

    alike = compared.repartition("value").sortWithinPartitions("value", "around").mapInPandas(
        families, "value long, around long, family long, start long"
    )
    alike = stored(alike.distinct(), "families")
    # Texts with the same words around a shingle share all of them, from the first run on.
    roots = alike.select("value", "around", "family").distinct()
    same = runs.filter("shared").join(roots, ["value", "around"], "left").select(
        "value", "around", F.coalesce("family", "around").alias("family"), F.lit(1 - least).cast("long").alias("start")
    )
    held = windows.join(alike.union(same), ["value", "around"]).select(
        "value", "family", "text_hash", F.greatest(F.lit(0), F.col("anchor") + F.col("start")).alias("start")
    )
    held = stored(held.distinct(), "held")
    # Passages held by the same texts count as one group.
    members = held.select("value", "family", "text_hash").distinct()
    sets = members.groupBy("value", "family").agg(
        F.count("*").alias("size"), F.min("text_hash").alias("b"), F.xxhash64(F.bit_xor(F.xxhash64("text_hash")), F.bit_xor(F.xxhash64("text_hash", F.lit(1))), F.count("*")).alias("set")
    )
    held = stored(held.join(sets.filter("size > 1"), ["value", "family"]).select(F.col("text_hash").alias("a"), "start", "b", "set").distinct(), "shared")
    classes = stored(connected_components(_tied(held.filter("a != b"))), "classes")

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, "component"):
            names, count = count_partners(group["a"], group["set"])
            yield pd.DataFrame({"text_hash": names, "links": count})

    grouped = held.select("a", "set").distinct().join(classes, F.col("a") == F.col("node")).select("component", "a", "set")
    counts = grouped.repartition("component").sortWithinPartitions("component").mapInPandas(partners, "text_hash long, links long")
    starts = held.select(F.col("a").alias("text_hash"), "start").distinct().groupBy("text_hash").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    shared = (
        texts.join(starts, "text_hash", "left")
        .join(counts, "text_hash", "left")
        .join(classes.withColumnRenamed("node", "text_hash"), "text_hash", "left")
        .filter("copies > 1 OR starts IS NOT NULL")
        .withColumn("component", F.coalesce("component", "text_hash"))
    )
    firsts = shared.groupBy("component").agg(F.min("first_id").alias("class_id"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("words").alias("end")))
    ranges = F.when(F.col("copies") > 1, whole).otherwise(F.expr(_MERGED.format(words=passage_words)))
    result = shared.join(firsts, "component").select(
        "text_hash", "class_id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), ranges.alias("passages")
    )
    return ids.select("doc_id", "text_hash").join(result, "text_hash").select("doc_id", "class_id", "links", "passages")
