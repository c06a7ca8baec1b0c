"""Token counts, token alignment and manifests against plain restatements."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import alignment, jobs, manifest, token_counts

# Made-up pieces that tokenizers treat in ways of their own.
PIECES = [
    "a", "B", "word", "don't", "it's", " ", " ", " ", "  ", "\n", "\t ", "́", "̣", "é", "中文字", "。", "1", "23", "!!", "🙂", "ᄀ", "ᅡ",
    "<|endoftext|>", "<|startoftext|>", "</s>", "<0x41>", "\xa0", "　", "▁", "\x00", "\x1c", "'l", "ﬁ", "x" * 90, "́" * 70,
]


def texts(seed: int, count: int, sizes: tuple[int, ...]) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.choice(sizes))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(name):
    file = token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain = Tokenizer.from_str(file)
    # Small chunks, so most texts are spliced from many.
    for counter in (token_counts.Counter(file, chunk=300, overlap=130), token_counts.Counter(file)):
        made = [None, "", *texts(1, 300, (3, 30, 300, 900))]
        want = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in made]
        assert counter.counts(made) == want


def test_a_long_text_without_spaces_is_counted_whole():
    counter = token_counts.Counter(token_counts.load_tokenizer(), chunk=1000, overlap=130)
    for text in ("ab" * 20_000, "word " * 300_000, "中" * 5000 + "。" + "文" * 5000):
        assert counter.counts([text]) == [len(counter.encoder.encode(text, add_special_tokens=False).ids)]


def test_document_tokens_keep_every_row(spark, tmp_path):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (2, None, "y"), (None, "", None), (3, "word " * 3000, "z")]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((tuple(r) for r in jobs.document_tokens(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted([(1, 11, 2, False)] * 2 + [(2, 0, 0, False), (None, 0, 0, False), (3, 15000, 3000, True)], key=str)


def plain_groups(aligner: alignment.Aligner, text: str) -> tuple[list, list]:
    """([(a ids, b ids), ...], [(a id, b id) of each overlap, ...]), by walking over both tokens' spans."""
    both = aligner.encoder.encode(f" {text}", add_special_tokens=False).ids, aligner.model.encode(text)
    spans = []
    for ids, side in zip(both, (aligner.a, aligner.b)):
        if not text or b"".join(side.tokens[i] for i in ids) != f" {text}".encode():
            return [], []
        ends = np.cumsum([len(side.tokens[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends[:-1]], ends, ids)))
    groups, low = [], 0
    for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
        groups.append(tuple([i for _, e, i in side if low < e <= end] for side in spans))
        low = end
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    return groups, links


def shown(groups: list) -> str:
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_galloping_finds_what_counting_finds():
    draw = np.random.default_rng(0)
    for few, many in ((1, 1), (5, 20_000), (9000, 9001), (20_000, 30_000)):
        short, long = (np.sort(draw.choice(40_000, n, replace=False)) for n in (few, many))
        assert alignment.gallop(short, long).tolist() == [int((long < s).sum()) for s in short]


def test_groups_equal_a_plain_walk():
    aligner = alignment.Aligner(*alignment.load_tokenizers())
    made = ["", "one", *texts(2, 400, (1, 3, 10, 40))]
    for start in range(0, len(made), 7):
        few = made[start : start + 7]
        for text, row in zip(few, aligner.rows(few).itertuples()):
            groups, links = plain_groups(aligner, text)
            assert row.groups == shown(groups) and (row.n_groups, row.n_links) == (len(groups), len(links))
            assert (row.n_a, row.n_b) == tuple(sum(len(g[i]) for g in groups) for i in (0, 1))


@pytest.mark.parametrize("common", [1 << 20, 4])
def test_alignment_counts_pairs_over_all_texts(spark, tmp_path, monkeypatch, common):
    # With few common pairs most counts come by way of the shuffle.
    monkeypatch.setattr(alignment, "_COMMON", common)
    made = ["the cat sat there", "the cat sat there", None, "", "the then thesis", "a▁b", *texts(3, 60, (5, 30))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    aligner = alignment.Aligner(*alignment.load_tokenizers())
    plain = [plain_groups(aligner, t or "") for t in made]
    count: dict = {}
    for _, links in plain:
        for link in links:
            count[link] = count.get(link, 0) + 1
    best: dict = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    want = [
        (
            i,
            *(sum(len(g[side]) for g in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(count[x] == best[x[1]] for x in links),
            sum(count[x] for x in links),
            hashlib.sha256(shown(groups).encode()).hexdigest() if groups else "",
        )
        for i, (groups, links) in enumerate(plain)
    ]
    assert sorted(tuple(r) for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()) == want


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_corpus_counts(alignment.aligned(docs, *alignment.load_tokenizers()), 32_000).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each one's path of (digests before, digests after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_trees(spark, fanout):
    rows = [(i, f"text {i}" if i % 5 else None, ["en", "de", None, "é"][i % 4 if i < 30 else 0], i) for i in range(45)]
    rows += [(7, "", "en", None), (8, "copy", "", 1), (8, "copy", "", 1), (None, "no id", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree long")
    found = manifest.seal(docs, ["doc_id", "text", "lang"], keep=["doc_id", "tree"], fanout=fanout)
    found = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    trees: dict = {}
    for row in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf, row))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: tree([x[2] for x in sorted(trees[t], key=lambda x: x[:3])], fanout) for t in names}
    root, upper = tree([built[t][0] for t in names], fanout)
    want = []
    for t, above in zip(names, upper):
        for (_, _, leaf, row), path in zip(sorted(trees[t], key=lambda x: x[:3]), built[t][1]):
            want.append((row[0], row[3], leaf, built[t][0], root, path + above, root))
    got = [(r[0], r[1], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]], r["folded"]) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "text", "en")], "doc_id long, text string, lang string")
    [row] = manifest.seal(docs, ["text"]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("4:text") and row["path"] == []
    assert manifest.seal(docs.limit(0), ["text"]).count() == 0
