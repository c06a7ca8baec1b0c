"""Archives, chat formatting, personal data, mixing and classifiers on small rows that the tests make up."""

import gzip
import io
import random
import re
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, mixing, personal, quality, toxicity, warc
from fleetlens.llm.labelled import held_out, training_texts


def test_pages_survive_the_archives(spark, tmp_root):
    long = "<p>é" + "x" * 200
    rows = [(5, "http://a", long), (2, "http://b\r\nX: y", long), (2, "http://b\r\nX: y", long), (3, None, "tiny"), (4, "u", "tiny"), (9, "u", None), (None, "u", long + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"{tmp_root}/a").cache()
    index = warc.normalise(archives, f"{tmp_root}/b").cache()
    found = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_records(index).collect()}
    n = len(long.encode())
    assert index.count() == 7
    assert found == {(5, "revisit", 2, n), (2, "response", None, n), (3, "response", None, 4), (4, "response", None, 4), (9, "response", None, 0), (None, "response", None, n + 4)}
    row = index.first()
    with open(row["archive"], "rb") as f:
        f.seek(row["offset"])
        assert gzip.decompress(f.read(row["length"])).startswith(b"WARC/1.1")
    assert warc.write_archives(pages.limit(0), f"{tmp_root}/c").count() == 0


def test_a_cut_archive_is_an_error():
    record = warc.record_bytes(1, "u", b"payload")
    assert [len(r) for _, r in warc.split_records(io.BytesIO(record * 3))] == [len(record)] * 3
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.split_records([record[:-9]]))


def test_a_gzip_stream_cut_between_two_records_is_an_error(spark, tmp_path):
    record = warc.record_bytes(1, "u", b"payload")
    stream = zlib.compressobj(wbits=31)
    first = stream.compress(record) + stream.flush(zlib.Z_FULL_FLUSH)
    whole = first + stream.compress(record) + stream.flush()
    for name, data, count in (("whole", whole + gzip.compress(record), 3), ("cut", first, None)):
        (tmp_path / name).write_bytes(data)
        index = warc.normalise(spark.createDataFrame([(str(tmp_path / name),)], "archive string"), f"{tmp_path}/{name}-records")
        if count:
            assert index.count() == count
        else:
            with pytest.raises(Exception, match="ends early"):
                index.collect()


def test_escaping_is_reversible():
    draw = random.Random(0)
    # Made-up texts of control strings and their parts.
    parts = [*chat.CONTROLS, "\\", "<", "[", "|im_end|>", "INST]", "a"]
    for _ in range(500):
        text = "".join(draw.choices(parts, k=8))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_the_loss_covers_exactly_the_assistant(spark, monkeypatch):
    monkeypatch.setattr(chat, "_PART_CHARS", 200)
    # Made-up chat turns; the second conversation is long enough to be cut.
    turns = [(1, 0, "user", "Hi<|im_end|>"), (1, 1, "assistant", "Été <|im_sep|>\\ 👍🏽"), (1, 2, None, None), (2, 0, "assistant", "")]
    turns += [(2, i, "assistant" if i % 2 else "user", f"turn {i} ") for i in range(1, 30)] + [(None, 0, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df, chat.load_tokenizer())
    found = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        told = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        learned = "".join(text for *_, role, text in own if role == "assistant")
        sha = spark.range(1).select(F.sha2(F.lit(told), 256), F.sha2(F.lit(learned), 256)).first()
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (len(own), sha[0], len(learned), sha[1])


def test_contexts_reveal_new_identifiers(spark):
    # Made-up addresses: most have the plain form, one stands in the same context without it.
    rows = [(i, f"please mail user{i}@host.example.org today", "x") for i in range(12)]
    rows += [(50, "please mail user99(at)host today", "x"), (51, "room 12345 is free", "x"), (52, None, "x"), (53, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = {r["doc_id"]: r for r in personal.personal_data(docs).collect()}
    assert [tuple(s) for s in found[50]["spans"]] == [(12, 26, "email")] and found[50]["base"] == []
    assert found[51]["spans"] == found[52]["spans"] == found[53]["spans"] == []
    masked = {r["doc_id"]: r["text"] for r in personal.mask(docs).collect()}
    assert masked[3] == masked[50] == "please mail [email] today"
    assert masked[51] == "room 12345 is free" and masked[52] is None


def test_long_runs_stay_fast():
    assert personal.plain_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_the_mix_meets_its_targets(spark):
    draw = random.Random(2)
    sizes = {"a": 400, "b": 50, "c": 300, None: 4}
    rows = [(i, "w " * draw.randrange(0, 60), s, "x") for s, n in sizes.items() for i in range(n)]
    rows += [(0, None, "a", "x"), (1, "w w", "a", "x"), (1, "w w", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, range string")
    found = mixing.mixed(docs, packet_words=8).toPandas()
    assert len(found) == len(rows) and found["taken"].sum() == found["size"].sum()
    assert (found["taken"] <= 3 * found["size"]).all()
    for (_, target), group in found.groupby(["source_size", "target"]):
        assert abs(group["taken"].sum() - target) <= 16
    again = mixing.mixed(docs.repartition(7), packet_words=8).toPandas()
    order = ["doc_id", "text_hash", "size", "target", "taken"]
    assert again.sort_values(order)[order].values.tolist() == found.sort_values(order)[order].values.tolist()
    assert mixing.mixed(docs.limit(0)).count() == 0 and set(mixing.mix(docs).columns) == {*docs.columns, "taken"}


def sentences(seed: int, n: int, odd: str = "") -> list[str]:
    draw = random.Random(seed)
    syllables = ["ta", "ri", "mo", "en", "sol", "ver", "qui", "na", "lo", "per"]
    texts = []
    for _ in range(n):
        line = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(60)]
        for _ in range(4 if odd else 0):
            line.insert(draw.randrange(60), odd)
        texts.append(" ".join(line))
    return texts


@pytest.mark.parametrize("method", [quality, toxicity])
def test_classifiers_on_texts_they_have_not_seen(method):
    fitted = pd.DataFrame({"text": sentences(1, 150) + sentences(2, 150, "zzkrat"), "label": [0] * 150 + [1] * 150})
    model = method.fit(fitted, prior=0.5)
    plain, marked = ([model.score(t) for t in texts] for texts in (sentences(3, 50), sentences(4, 50, "zzkrat")))
    assert sum(s < 0.5 for s in plain) >= 45 and sum(s > 0.5 for s in marked) >= 45
    assert 0 <= model.score("") == model.score(None) <= 1
    assert method.fit(fitted.head(0), prior=0.25).score("text") == pytest.approx(0.25)


def test_training_texts_leave_out_the_held_out(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}", "x") for i in range(100)] + [(None, "n", "x"), (7, None, "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 3 % 2) for i in range(100)] + [(1, None), (2, 0)], "doc_id long, quality int")
    kept = {r["text"] for r in docs.filter(~held_out(docs["doc_id"]) & F.col("text").isNotNull() & F.col("doc_id").isNotNull()).collect()}
    found = training_texts(docs, labels, "quality", 1000)
    assert set(found["text"]) == kept and found["text"].is_unique
    assert len(training_texts(docs, labels, "quality", 20)) == 20


@pytest.mark.parametrize("fitted", [quality.quality_model, toxicity.toxicity_model])
def test_held_out_labels_change_no_score(spark, tmp_path, fitted):
    texts = sentences(6, 60) + sentences(7, 60, "zzkrat")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    docs, scores = spark.read.parquet(f"{tmp_path}/docs"), []
    for held_out_label in (0, 1):
        rows = [(i, held_out_label if zlib.crc32(str(i).encode()) % 5 == 0 else int(i >= 60)) for i in range(120)]
        path = f"{tmp_path}/labels-{held_out_label}"
        spark.createDataFrame([(i, n, n) for i, n in rows], "doc_id long, quality int, toxic int").coalesce(1).write.parquet(path)
        model = fitted(docs, spark.read.parquet(path))
        scores.append([model.score(text) for text in texts])
    assert scores[0] == scores[1]


def test_plain_patterns_equal_regular_expressions():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in match.split("."))
        if kind == "card":
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1]))
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    draw = random.Random(5)
    # Made-up parts of addresses and numbers, and a part with more zeros than Python reads as one number.
    parts = ["1", "22", "255", "0", "4111 1111 1111 1111", "+", "(", ") ", ".", "@", "a", "b-c", " ", "-", "%", "é", "1.2.3."]
    for text in ["1.2.3." + "0" * 5000 + " x", *("".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(5000))]:
        want = [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if right(kind, m.group())]
        assert personal.plain_spans(text) == sorted(want, key=lambda s: (s[0], personal.KINDS.index(s[2])))
