"""Language, quality, secrets, fingerprints, archives and vector search on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import language, quality, samples, secrets, sketches, topk, warc

SYLLABLES = {"aa": ["ka", "ri", "to", "mu"], "bb": ["sch", "ung", "ein", "ter"], "cc": ["ño", "ción", "que", "las"]}


def prose(kind, seed, n=40):
    order = random.Random(seed)
    return " ".join("".join(order.choices(SYLLABLES[kind], k=order.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(kind, i), kind) for i in range(300) for kind in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 99
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ka" * 300_000), (None, "kari")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict_languages(odd.withColumn("score", F.lit("x")), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, None)] == ["und", "und", "und", "aa", "aa"]
    assert not got[1].accepted and got[1].score == 0
    nothing = language.fit_languages(docs.limit(0))
    assert language.predict_languages(docs.limit(2), nothing).collect()[0].lang_pred == "und"


def test_long_and_rare_languages_are_learnt(spark):
    long = [(i, prose(kind, i, 8000), kind) for i in range(12) for kind in [list(SYLLABLES)[i % 2]]]
    docs = spark.createDataFrame(long, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 8"))
    assert {(r.doc_id % 2, r.lang_pred) for r in language.predict_languages(docs, model).collect()} == {(0, "aa"), (1, "bb")}
    rows = [(i, prose("aa", i, 12), "aa") for i in range(10_000)] + [(10_000, prose("cc", 1, 60), "cc")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(i, prose(["aa", "cc"][i % 2], 20_000 + i)) for i in range(40)], "doc_id long, text string")
    assert {(r.doc_id % 2, r.lang_pred) for r in language.predict_languages(asked, model).collect()} == {(0, "aa"), (1, "cc")}


def test_quality_needs_good_labels_only(spark):
    junk = lambda i: " | ".join(prose("aa", i).upper().split())
    docs = spark.createDataFrame([(i, junk(i) if i % 5 < 2 else prose("aa", i)) for i in range(3000)], "doc_id long, text string")
    labels = docs.where("doc_id < 2000 and doc_id % 5 > 1 and doc_id % 2 = 0").select("doc_id", F.lit(1).alias("quality"))
    model = quality.fit_quality(docs.where("doc_id < 2000"), labels)
    assert abs(model.prior - 0.6) < 0.1
    kept = {i: r for i, r in quality.score_quality(docs.where("doc_id >= 2000"), model).groupBy((F.col("doc_id") % 5 > 1).alias("good")).agg(F.avg((F.col("score") >= 0.3).cast("int"))).collect()}
    assert kept[True] >= 0.9 and kept[False] <= 0.1


def test_quality_of_held_out_texts(spark):
    junk = lambda i: " | ".join(prose("aa", i).upper().split())
    rows = [(i, junk(i) if i % 4 == 0 else prose("aa", i), int(i % 4 > 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.where("doc_id < 800 and doc_id % 3 = 0").select("doc_id", "quality")
    model = quality.fit_quality(docs.where("doc_id < 800"), labels)
    assert abs(model.prior - 0.75) < 0.05
    scored = quality.score_quality(docs.where("doc_id >= 800"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.98
    odd = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2)], "doc_id long, text string, score int")
    got = quality.score_quality(odd, model).collect()
    assert len(got) == 3 and len({r.score for r in got}) == 1 and 0 <= got[0].score <= 1
    for none in (labels.limit(0), labels.withColumn("quality", F.lit(None).cast("int"))):
        assert quality.score_quality(odd, quality.fit_quality(docs, none)).first().score == 0.5


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_overlap_and_size(spark):
    base = [f"w{i}" for i in range(3000)]
    texts = {"a": " ".join(base[:2000]), "b": " ".join(base[1000:]), "c": " ".join(base[:90]), "d": " ".join(base[30:60]), "e": "one two", "f": ""}
    table = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("sketch", sketches.sketch("text"))
    pairs = table.alias("x").join(table.alias("y"), F.col("x.name") <= F.col("y.name")).select(
        F.col("x.name").alias("one"),
        F.col("y.name").alias("other"),
        sketches.resemblance(F.col("x.sketch"), F.col("y.sketch")).alias("same"),
        sketches.containment(F.col("y.sketch"), F.col("x.sketch")).alias("held"),
        sketches.distinct_shingles(F.col("x.sketch")).alias("size"),
    )
    for r in pairs.collect():
        a, b = shingles(texts[r.one]), shingles(texts[r.other])
        assert abs(r.same - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
        assert abs(r.held - (len(a & b) / len(b) if b else 1)) < 0.25
        assert abs(r.size - len(a)) <= 0.3 * len(a)
    parts = spark.createDataFrame([(1, " ".join(base[i : i + 504])) for i in range(0, 2000, 500)], "k int, text string")
    merged = sketches.merged_sketches(parts.withColumn("sketch", sketches.sketch("text")), ["k"]).first().sketch
    assert merged == spark.createDataFrame([(" ".join(base[:2004]),)], "text string").select(sketches.sketch("text")).first()[0]


def test_edited_texts_follow_the_next_document(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK", 3)
    order = random.Random(2)
    rows = [(i * i, "".join(order.choices("ab é\n", k=order.randint(0, 60)))) for i in range(40)] + [(50, None), (49, "twice"), (-7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"block": F.lit(1), "sketch": F.lit(2)})
    found = sorted((r.doc_id, r.n_chars, r.edited_text) for r in sketches.sketch_edits(docs).collect())
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (-r[0], r[1]))
    expected = []
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        expected.append((i, len(text), text[: len(text) - half] + after[:half]))
    assert found == sorted(expected)
    alone = sketches.sketch_edits(docs.where("doc_id = -7")).collect()
    assert [r.edited_text for r in alone] == ["x"] and alone[0].near_next == 1
    assert sketches.sketch_edits(docs.limit(0)).count() == 0


# Ids of any kind: hashes over the whole 64-bit range, and a cluster with one far-off id.
IDS = {
    "hashed": [-(1 << 63), (1 << 63) - 1, *np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 4000).tolist()],
    "clustered": [*range(4000), 1 << 62],
}


@pytest.mark.parametrize("kind", IDS)
def test_id_ranges_hold_equal_shares(spark, kind):
    rows = spark.createDataFrame([(i,) for i in IDS[kind]], "doc_id long")
    bounds = samples.id_bounds(rows, "doc_id", 20, len(IDS[kind]))
    sizes = rows.groupBy(samples.bounds_passed(F.col("doc_id"), bounds).alias("part")).count().collect()
    assert sorted(r.part for r in sizes) == list(range(20)) and max(r["count"] for r in sizes) < 3 * len(IDS[kind]) / 20
    sample = samples.id_bounds(rows, "doc_id", 20, 100 * len(IDS[kind]))  # as if the table were larger
    assert set(sample) <= set(IDS[kind])


@pytest.mark.parametrize("kind", IDS)
def test_documents_with_any_ids_are_edited_and_archived(spark, tmp_path, monkeypatch, kind):
    ids = sorted(IDS[kind], reverse=True)[::10]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    monkeypatch.setattr(sketches, "BLOCK", 20)
    found = {r.doc_id: r.edited_text for r in sketches.sketch_edits(docs).collect()}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        half = len(f"text {i}") // 2
        assert found[i] == f"text {i}"[: len(f"text {i}") - half] + f"text {after}"[:half]
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    warc.write_archives(pages, f"{tmp_path}/a", shard_bytes=500)
    sizes = [r.records for r in spark.read.parquet(f"{tmp_path}/a/manifest").collect()]
    assert sum(sizes) == len(ids) and len(sizes) > 5 and max(sizes) < 4 * len(ids) / len(sizes)
    assert {r.page_id for r in warc.read_archives(spark, f"{tmp_path}/a").collect()} == set(ids)


PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("roll", [200, 1 << 20])
def test_archives_are_a_deterministic_round_trip(spark, tmp_path, roll):
    twice, short = "é" * 80, "short"
    rows = [(5, "u5", twice), (3, "u\n3", twice), (9, None, twice), (1, "u1", short), (2, "u2", short), (4, "u4", None), (7, "u7", "b" * 100), (7, "u7", "b" * 100), (None, "n", "alone")]
    pages = spark.createDataFrame(rows, PAGES).withColumns({"kind": F.lit(1), "digest": F.lit(2)})
    warc.write_archives(pages, f"{tmp_path}/a", roll=roll)
    found = warc.read_archives(spark, f"{tmp_path}/a").collect()
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes, r.payload_digest) for r in found)
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    kinds = {5: 3, 9: 3}
    expected = [(i or 0, "revisit" if i in kinds else "response", kinds.get(i, 0), len((t or "").encode()), digest(t)) for i, _, t in rows]
    expected[7] = (7, "revisit", 7, *expected[7][3:])
    assert got == sorted(expected)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in found)
    warc.write_archives(pages.repartition(4), f"{tmp_path}/b", roll=roll)
    files = lambda name: {p.name: p.read_bytes() for p in (tmp_path / name).glob("*.gz")}
    assert files("a") == files("b") and len(files("a")) > (roll == 200)
    assert not list(tmp_path.glob("*/_temporary*"))
    warc.write_archives(pages.limit(0), f"{tmp_path}/c")
    assert warc.read_archives(spark, f"{tmp_path}/c").count() == 0


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 7)])
def test_top_matches_equal_brute_force(spark, blocks):
    order = np.random.default_rng(1)
    vectors = order.integers(-3, 4, (60, 4)) / 256  # small weights give many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")]), (103, [float("inf")]), (None, [1.0]), (104, []), (105, [2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("vector", topk.quantised("embedding"))
    known = {i: [int(np.floor(256 * x)) for x in v] for i, v in [*rows, (104, []), (105, [2.0])]}
    found = topk.top_matches(table.where("vec_id % 20 = 0"), table, 5, *blocks).orderBy("query_id", "rank").collect()
    expected = []
    for q in (0, 20, 40):
        scores = [(-sum(a * b for a, b in zip(known[q], v, strict=False)), i) for i, v in known.items() if i != q]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], start=1)]
    assert [tuple(r) for r in found] == expected
    assert topk.top_matches(table.limit(0), table).count() == 0
    assert topk.top_matches(table.where("vec_id = 0"), table.where("vec_id < 3")).count() == 2


def test_secrets_are_told_from_look_alikes(spark):
    # Made-up credentials and look-alikes.
    token = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    lines = [(i % 2 == 0, "src", f'token = "{token(i)}"' if i % 2 == 0 else f"commit {token(i)} by ann") for i in range(400)]
    labelled = spark.createDataFrame(lines, "doc_id boolean, source string, text string")
    labelled = secrets.find_candidates(labelled).withColumnRenamed("doc_id", "is_secret")
    text = f'é first line\nthen token = "{token("x")}" and {token("y")}=='
    rows = [(1, text, None), (2, None, "src"), (3, "", "src"), (4, f"see commit {token('z')} by bob", "src"), (4, f"see commit {token('z')} by bob", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"line": F.lit(1), "score": F.lit(1)})
    found = secrets.scan_secrets(docs, labelled, ["token", "commit", "line"]).collect()
    first = next(r for r in found if r.doc_id == 1 and r.is_secret)
    line = text.split("\n")[first.line - 1]
    assert line[first.start : first.start + first.length] == token("x")
    assert first.digest == hashlib.sha256(token("x").encode()).hexdigest()
    assert [r.is_secret for r in found if r.doc_id == 4] == [False, False]
    second = max(secrets.find_candidates(docs.where("doc_id = 1")).collect(), key=lambda r: r.start)
    assert line[second.start :] == second.candidate == token("y") + "=="
    assert secrets.find_candidates(docs.limit(0)).count() == 0
    assert secrets.scan_secrets(docs.limit(0), labelled.limit(0), ["token"]).count() == 0
    assert {r.score for r in secrets.scan_secrets(docs, labelled.limit(0), ["token"]).collect()} == {1.0}


@pytest.mark.parametrize(
    ("line", "found"),
    [  # every credential here is made up for the test
        ("API_KEY=q8Zr2LmX0vTb4NcY7wKd", ["q8Zr2LmX0vTb4NcY7wKd"]),
        ("export AWS_SECRET_ACCESS_KEY=q8Zr2LmX0vTb4NcY7wKd==", ["AWS_SECRET_ACCESS_KEY", "q8Zr2LmX0vTb4NcY7wKd=="]),
        ("GET https://example.com/a?token=x7Kp2&page=2", ["x7Kp2"]),
        ("x=q8Zr2LmX0vTb4NcY7wKd", ["q8Zr2LmX0vTb4NcY7wKd"]),
        ("DB_PASSWORD=hu!nt$er,2", ["hu!nt$er,2"]),
        ("Server=db;Password=p&ss;Database=x;", ["p&ss"]),
        ('{"api_key":"a b\\"c","n":1}', ['a b\\"c']),
        ("config['secret'] = 'it\"s'", ['it"s']),
        ("the password is \"é1!\" for now", ["é1!"]),
        ("login --password hunter2 now", ["hunter2"]),
        ("<password>abc</password>", ["abc"]),
        ('token = "see q8Zr2LmX0vTb4NcY7wKd"', ["q8Zr2LmX0vTb4NcY7wKd", "see q8Zr2LmX0vTb4NcY7wKd"]),
        ("the key to a short walk", []),
    ],
)
def test_named_values_are_candidates(spark, line, found):
    rows = secrets.find_candidates(spark.createDataFrame([(1, line, "a")], "doc_id long, text string, source string")).collect()
    assert sorted(r.candidate for r in rows) == sorted(found)
    for r in rows:
        end = r.start + len(r.candidate)
        assert (r.before, r.candidate, r.after) == (line[: r.start], line[r.start : end], line[end : end + secrets.AFTER])


def test_short_findings_are_not_given_away(spark):
    rows = [("a", "hunter2", "password=", "", True), ("a", "walk", "key: ", "", False)]
    labelled = spark.createDataFrame(rows, "path string, candidate string, before string, after string, is_secret boolean")
    docs = spark.createDataFrame([(1, "password=hunter2", "a")], "doc_id long, text string, source string")  # made up
    assert [r.preview for r in secrets.scan_secrets(docs, labelled, ["walk"]).collect()] == ["h"]
