"""Near-duplicates, shared passages, benchmark copies and neighbours against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import components, decontaminate, neighbours, passages, simhash
from fleetlens.llm.components import connected_components

DOCS = "doc_id long, text string, score string"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_links_connect_what_brute_force_connects(spark):
    draw = random.Random(1)
    centre = draw.getrandbits(64)
    # A crowd around one value overflows the pairwise groups; the rest stand alone or in twos.
    values = {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(30)) for _ in range(150)}
    values |= {draw.getrandbits(64) for _ in range(100)}
    values |= {v ^ 5 for v in list(values)[:20]} | {0, 3}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = dict(connected_components(simhash.close_links(prints, 2)).collect())
    bits = np.array(signed).view(np.uint64)
    group = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for i, v in enumerate(signed):
            near = [signed[j] for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2)]
            low = min(group[n] for n in near)
            changed |= low != group[v]
            group[v] = low
    assert {v: found.get(v, v) for v in signed} == group


def broadcast_parts(df) -> list[str]:
    """The steps below each broadcast in a table's plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    ends = [next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan)) for i in range(len(plan))]
    return ["\n".join(plan[i:end]) for i, end in enumerate(ends) if "BroadcastExchange" in plan[i]]


def test_variants_of_fingerprints_are_never_broadcast(spark, monkeypatch):
    tables = []
    store = simhash.stored
    monkeypatch.setattr(simhash, "stored", lambda df, name: tables.append(df) or store(df, name))
    tables.append(simhash.close_links(spark.range(200).select(F.col("id").alias("fingerprint"))))
    assert len(tables) == 2 and not any("Generate" in part for df in tables for part in broadcast_parts(df))


def test_near_duplicates_broadcast_no_table(spark, monkeypatch):
    tables = []
    store = simhash.stored
    for module in (simhash, components):
        monkeypatch.setattr(module, "stored", lambda df, name: tables.append(df) or store(df, name))
    docs = spark.createDataFrame([(i, words(40, i // 2), None) for i in range(12)], DOCS)
    tables += [simhash.near_duplicates(docs), simhash.one_of_each(docs)]
    assert len(tables) > 10 and not any(broadcast_parts(df) for df in tables)


def test_near_duplicates_with_odd_rows(spark):
    rows = [(3, "One two three", "x"), (7, "one  TWO\nthree", None), (7, "one  TWO\nthree", None), (4, None, "x"), (9, "", "x"), (None, "alone here now", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(3, 3), (7, 3), (7, 3), (4, 4), (9, 4), (None, None)], key=str)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted((r["doc_id"] for r in kept.collect()), key=str) == [3, 4, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shared_passages(spark):
    shared, edited = words(60, 1), words(80, 2).split()
    changed = [*edited[:70], "new", *edited[71:]]
    rows = [
        (1, f"{words(100, 3)} {shared} {words(30, 4)}", "x"),
        (2, f"{words(10, 5)} {shared} {words(90, 6)}", "x"),
        (3, " ".join(edited), "x"),
        (4, " ".join(changed), "x"),
        (5, words(200, 7), "x"),
        (6, words(55, 8), "x"),
        (7, words(55, 8), "x"),
        (8, "short text", "x"),
        (9, "short text", "x"),
        (10, "again " * 5000, "x"),
        (11, None, "x"),
        (12, "", "x"),
    ]
    found = {r["doc_id"]: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r["class_id"] for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 6: 6, 7: 6}
    (start, end), = found[1]["passages"]
    assert 96 <= start <= 112 and 148 <= end <= 164
    assert passages.repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_edited_variants_do_not_hide_a_shared_passage(spark):
    # Made-up texts: of each passage, two hold it unchanged and 25 with words changed all over.
    rows = []
    for p in range(4):
        passage = words(55, p).split()
        for i in range(27):
            held = [w if i > 24 or (j + i) % 17 else f"w{i}x{j}" for j, w in enumerate(passage)]
            doc_id = 100 * p + i
            rows.append((doc_id, f"{words(60, 1000 + doc_id)} {' '.join(held)} {words(60, 2000 + doc_id)}", "x"))
    found = {r["doc_id"]: r["class_id"] for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {100 * p + i: 100 * p + 25 for p in range(4) for i in (25, 26)}


def test_links_count_all_texts_that_share_a_passage(spark):
    shared, other = words(60, 1), words(60, 2)
    rows = [(i, f"{words(70, 10 + i)} {shared} {words(70, 30 + i)}", "x") for i in range(6)]
    rows += [(6, f"{rows[0][1]} {other}", "x"), (7, f"{words(80, 50)} {other}", "x"), (8, rows[1][1], "x")]
    found = {r["doc_id"]: r["links"] for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{i: 6 for i in range(6)}, 6: 7, 7: 1, 8: 6}


def test_passages_link_what_all_pairs_of_runs_link(spark):
    # Made-up texts: passages of 60 words with none to two of them changed, between words of their own.
    draw, rows = random.Random(5), []
    for i in range(30):
        passage = words(60, i % 10).split()
        for place in draw.sample(range(60), i // 10):
            passage[place] = f"w{i}x{place}"
        rows.append((i, f"{words(12, 100 + i)} {' '.join(passage)} {words(12, 200 + i)}", "x"))
    runs = []
    for _, text, _ in rows:
        w = text.split()
        shingles = [tuple(w[j : j + 5]) for j in range(len(w) - 4)]
        runs.append([set(shingles[j : j + 46]) for j in range(len(shingles) - 45)])
    linked = {
        (i, j)
        for i in range(30)
        for j in range(i + 10, 30, 10)
        if any(len(a & b) >= 0.8 * len(a | b) for a in runs[i] for b in runs[j])
    }
    found = {r["doc_id"]: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(linked) >= 10 and set(found) <= {i for pair in linked for i in pair}
    assert sum(i in found and j in found and found[i]["class_id"] == found[j]["class_id"] for i, j in linked) >= 0.9 * len(linked)


def test_common_passages_are_dealt_over_tasks_without_loss(spark, monkeypatch):
    rows = [(i, f"{words(60, 10 + i)} {words(60, 1)} {words(60, 90 + i)}", "x") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    dealt = {r["doc_id"]: (r["class_id"], r["links"], r["passages"]) for r in passages.repeated_passages(docs).collect()}
    monkeypatch.setattr(passages, "_COMMON_SHARE", 2.0)
    assert dealt == {r["doc_id"]: (r["class_id"], r["links"], r["passages"]) for r in passages.repeated_passages(docs).collect()}
    assert {v[:2] for v in dealt.values()} == {(0, 39)}


def test_compact_windows_cover_each_run_once():
    values = np.random.default_rng(0).integers(0, 1 << 40, 60).astype(np.uint64)
    windows = passages.compact_windows(values, 10)
    for i in range(51):
        for j in range(i + 10, 61):
            holds = [w for w in windows if w[2] <= i <= w[1] < j <= w[3]]
            assert [w[0] for w in holds] == [values[i:j].min()]


def test_benchmark_copies(spark):
    item = words(40, 1)
    edited = item.split()
    edited[5], edited[20] = "other", "Word,"
    del edited[30]
    rows = [
        (1, f"{words(50, 2)} {item.upper()}! {words(50, 3)}", "x"),
        (2, f"{words(50, 4)} {' '.join(edited)} {words(50, 5)}", "x"),
        (3, words(300, 6), "x"),
        (4, None, "x"),
        (5, "", "x"),
        (None, item, "x"),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.contaminated(docs, items).collect()}
    assert set(found) == {1, 2, None} and {r["item_id"] for r in found.values()} == {10}
    assert (found[1]["score"], found[1]["start_word"], found[1]["end_word"]) == (1.0, 50, 90)
    assert 0.8 < found[2]["score"] < 1
    assert sorted(r["doc_id"] for r in decontaminate.clean_documents(docs, items).collect()) == [3, 4, 5]
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def slow_alignment(a: list[int], b: list[int]) -> float:
    table, best = [[0.0] * (len(a) + 1) for _ in range(len(b) + 1)], 0.0
    for i, y in enumerate(b, 1):
        for j, x in enumerate(a, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment_scores_equal_the_plain_recurrence():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(1, 15))] for _ in range(2))
        score, start, end = decontaminate.align(np.array(a, np.uint64), np.array(b, np.uint64))
        assert score == slow_alignment(a, b)
        assert score == 0 or slow_alignment(a[start:end], b) == score


@pytest.mark.parametrize("candidates", [32_000, 700])
def test_neighbours_against_brute_force(spark, candidates):
    draws = np.random.default_rng(0)
    table = draws.normal(size=(1500, 16))
    table[7] = table[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), candidates=candidates).toPandas()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    hits = 0
    for q, rows_of in found.groupby("query_id"):
        near = unit @ unit[q]
        near[q] = -2
        best = np.lexsort((np.arange(1500), -near))[:5]
        assert sorted(rows_of["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(rows_of["vec_id"]))
    assert found["query_id"].nunique() == 30 and hits >= (150 if candidates > 1500 * 16 else 100)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_a_repeated_row_takes_one_place(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)] + [(1, [1.0, 0.1])] * 4
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def recall(spark, table: np.ndarray, queries: list[int], **settings: int) -> float:
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter(vectors["vec_id"].isin(queries)), **settings).toPandas()
    unit, hits = table / np.linalg.norm(table, axis=1, keepdims=True), 0
    for q in queries:
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(len(table)), -near))[:5]) & set(found["vec_id"][found["query_id"] == q]))
    return hits / 5 / len(queries)


def test_many_copies_do_not_end_the_search(spark):
    draws = np.random.default_rng(1)
    table = draws.normal(size=(3000, 8))
    table[2000:] = table[1999]
    table[:40] = table[1999] + draws.normal(size=(40, 8))
    assert recall(spark, table, list(range(40)), trees=1, candidates=900) >= 0.9


def test_the_search_goes_as_far_as_recall_needs(spark):
    table = np.random.default_rng(2).normal(size=(3000, 32))
    assert recall(spark, table, list(range(0, 3000, 50)), candidates=500) >= 0.9


@pytest.mark.parametrize("others", [0, 400])
def test_an_item_copied_often_is_found_every_time(spark, others):
    item = words(30, 50)
    rows = [(i, f"{words(others // 2, 60 + i)} {item} {words(others // 2, 100 + i)}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, words(30, 51))], "item_id long, text string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 1) for i in range(30)]
