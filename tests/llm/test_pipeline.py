"""The corpus pipeline as a whole, and its stages on odd rows, with documents made up for the tests."""

import random

import pytest

import corpus_pipeline
from fleetlens.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = [f"{a}{b}" for a in ("river", "stone", "garden", "winter", "letter", "market") for b in ("", "s", "side", "man", "ward", "ly")]
BAD = [f"{a}{b}" for a in ("zxq", "wvk", "qqj", "xkz") for b in ("a", "o", "u", "ip", "ok", "ul")]


def text(seed: int, words: list[str], count: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(count))


def write(spark, folder: str, docs: list[tuple], labels: list[tuple], items: list[tuple]) -> str:
    rows = [(i, t, "en", source, len(t) if t is not None else None) for i, t, source in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tmp_root):
    docs = [(i, text(i, GOOD if i % 2 else BAD), "web" if i % 3 else None) for i in range(120)]
    labels = [(i, i % 2, 0) for i in range(100)]
    item = " ".join(f"item{n}" for n in range(40))
    copied = text(1, GOOD)
    docs += [
        (201, copied, "books"),  # the same text as document 1
        (203, f"{text(203, GOOD)} {item} {text(204, GOOD)}", "books"),
        (205, f"{text(205, GOOD)} write to jo.doe@example.org today", "books"),
        (207, text(207, BAD), "books"),
    ]
    folder = write(spark, tmp_root, docs, labels, [(1, item), (2, None)])
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {i for i in found if i % 2 == 0}, "texts of the rejected kind stay out"
    assert not {201, 203, 207} & set(found)
    kept_before_mixing = {i for i, *_ in docs if i % 2} - {201, 203, 207}
    # The mix may leave out documents of a source that has more than its share.
    assert set(found) <= kept_before_mixing and 205 in found
    assert "jo.doe@example.org" not in found[205]["text"] and "[email]" in found[205]["text"]
    assert found[205]["n_chars"] == len(found[205]["text"])
    words = {i: len(r["text"].split()) for i, r in found.items()}
    assert all(0 < r["taken"] <= 3 * words[i] for i, r in found.items())


def test_all_stages_but_the_last_keep_the_columns_of_odd_rows(spark, tmp_root):
    good = text(5, GOOD)
    odd = [(1, None, None), (2, "", "web"), (3, good, "web"), (3, good, "web"), (None, text(6, GOOD), "web"), (4, "x " * 600_000, "web")]
    folder = write(spark, tmp_root, odd, [(3, 1, None), (None, 0, 0)], [(None, "")])
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 AS score", "2 AS component", "3 AS text_hash")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {3, 4} <= {r["doc_id"] for r in kept.select("doc_id").collect()}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*docs.columns, "taken"] and {r["doc_id"] for r in mixed.select("doc_id").collect()} <= {3, 4, None}


@pytest.mark.parametrize("sizes", [{"a": 9000, "b": 9000, "c": 9000}, {"a": 20_000, "b": 600, None: 4000}])
def test_sources_get_their_targets(spark, sizes):
    rows, i = [], 0
    for source, words in sizes.items():
        for _ in range(words // 100):
            rows.append((i, text(i, GOOD, 100), source))
            i += 1
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    # Targets worked out source by source: what exceeds three times a source goes to the others by weight.
    weight = dict(zip(sizes, (1, 2, 3)))
    want, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        open_sources = [s for s in sizes if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = [s for s in open_sources if share[s] > 3 * sizes[s]]
        want |= share | {s: 3.0 * sizes[s] for s in over}
        if not over:
            break
        full |= set(over)
        left -= sum(3.0 * sizes[s] for s in over)
    source_of = {i: s for i, _, s in rows}
    found["source"] = [source_of[i] for i in found["doc_id"]]
    for source in sizes:
        part = found[found["source"].isna() if source is None else found["source"] == source]
        assert part["target"].iloc[0] == pytest.approx(want[source])
        assert abs(part["taken"].sum() - want[source]) <= 600
        assert (part["taken"] <= 3 * part["size"]).all()
