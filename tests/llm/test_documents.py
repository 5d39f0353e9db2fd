"""Near copies, mixing, packing and personal data on small made-up documents."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from spendlake.llm import mixing, packing, pii, simhash

DOCS = "doc_id long, text string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def words(seed, n):
    order = random.Random(seed)
    return " ".join("".join(order.choices("abcdefghij", k=order.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty and a long text, a repeated row, and columns with clashing names."""
    rows = [(1, words(1, 300), "a", 9), (1, words(1, 300), "a", 9), (2, None, "a", None), (3, "", None, 0)]
    rows += [(None, words(2, 50), None, 1), (4, "x" * 200_000, "b", 1), (5, words(1, 299), "b", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    return docs.withColumns({"copy": F.lit("c"), "rate": F.lit(1), "fingerprint": F.lit(2), "component": F.lit(3), "spans": F.lit(4)})


# Near copies


def test_text_fingerprint_follows_its_definition():
    for text in ("One two\tTHREE four\nfive five five", "one", "a b", "", " \n", "É é Ü ü x"):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        width = min(3, len(parts))
        shingles = [" ".join(parts[i : i + width]) for i in range(len(parts) - width + 1)] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text.encode()) % (1 << 64) == (bits if parts else 0)


def components(points, bits):
    """Smallest reachable point of each, by comparing all pairs."""
    points, found = sorted(points), {}
    for start in points:
        if start not in found:
            reached = [start]
            while reached:
                at = reached.pop()
                if at not in found:
                    found[at] = start
                    reached += [p for p in points if p not in found and (p ^ at).bit_count() <= bits]
    return found


def test_shards_stay_small_beyond_the_sample():
    points = np.random.default_rng(5).integers(0, 1 << 63, 400_000, np.uint64)
    tree = simhash.grow(points[:64], len(points), 2000, 2)
    sizes = Counter()
    for shard, dealt in simhash.route(tree, points, 2):
        sizes[shard] += len(dealt)
    assert max(sizes.values()) < 5 * 2000


@pytest.mark.parametrize(("shard", "sample"), [(40, 16384), (40, 30), (100_000, 16384)])
def test_links_connect_what_all_pairs_connect(spark, shard, sample):
    order = random.Random(3)
    points = {order.getrandbits(63) for _ in range(400)}
    for centre in list(points)[:20]:  # chains and clusters of close fingerprints
        for _ in range(order.randint(1, 30)):
            centre ^= (1 << order.randrange(63)) | (1 << order.randrange(63))
            points.add(centre)
    table = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.fingerprint_links(table, 2, shard=shard, sample=sample)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = components(points, 2)
    assert {p: found.get(p, p) for p in points} == expected


def test_near_copies_of_odd_rows(spark, odd):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_copies(odd).collect()}
    assert {(2, 2), (3, 2), (4, 4), (1, 1), (None, None)} <= groups
    kept = simhash.drop_near_copies(odd)
    assert kept.columns == odd.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == ids[2] == ids[4] == ids[None] == 1 and ids[3] == 0
    assert simhash.near_copies(odd.limit(0)).count() == 0


# Mixing


def test_poisson_counts_follow_the_distribution():
    uniform = (np.arange(100_000) + 0.5) / 100_000
    for mean in (0.01, 0.7, 3.0, 900.0):
        counts = mixing.poisson_count(uniform, np.full(len(uniform), mean))
        assert abs(counts.mean() - mean) < 0.01 * max(1, mean) and abs(counts.var() - mean) < 0.02 * max(1, mean)
    assert mixing.poisson_count(np.array([0.5, 0.5]), np.array([0.0, np.nan])).tolist() == [0, 0]


def test_mix_reaches_its_weights_and_repeats(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source")
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 3000) < 250 and abs(sizes["small"] - 3000) < 250
    first = [tuple(r) for r in mixed.select("doc_id", "copy").collect()]
    assert first == [tuple(r) for r in mixing.mix_sources(docs.repartition(5), weights).select("doc_id", "copy").collect()]
    assert len(set(first)) == len(first) and first != sorted(first)


def test_mix_of_odd_rows(spark, odd):
    mixed = mixing.mix_sources(odd)
    assert sorted(mixed.columns) == sorted(odd.columns) and dict(mixed.dtypes)["copy"] == "int"
    counts = Counter((r.doc_id, r.copy) for r in mixed.collect())
    assert all(n == 2 for (doc, _), n in counts.items() if doc == 1)  # equal rows draw alike
    assert mixing.mix_sources(odd.limit(0)).count() == 0


# Packing


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")
def test_packing_is_an_exact_round_trip(spark, odd):
    exact = tokenizers.Tokenizer.from_file(TOKENIZER)
    more = spark.createDataFrame([(10 + i, words(i, 20 * i), "a", 1) for i in range(60)], DOCS)
    docs = odd.select("doc_id", "text").unionByName(more.select("doc_id", "text"))
    pieces = packing.pack_documents(docs, TOKENIZER).collect()
    sequences, documents = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
    padding = 0
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 2048
        padding += 0 if ends[-1].bit_count() == 1 else 2048 - ends[-1]
    assert padding < 0.02 * sum(p.length for p in pieces)
    for row in docs.where("doc_id is null or doc_id <> 1").collect():
        parts = sorted(documents[row.doc_id], key=lambda p: p[0])
        ids = np.concatenate([ids for _, ids, _ in parts]).tolist()
        assert ids == [*exact.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert {tokens for *_, tokens in parts} == {len(ids)}
    assert sum(len(ids) for _, ids, _ in documents[1]) == 2 * documents[1][0][2]  # both copies of the repeated row
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")
def test_packed_sequences_hold_their_tokens(spark):
    text = words(7, 900)
    docs = spark.createDataFrame([(1, text, "a", len(text))], DOCS)
    pieces = sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda p: p.start)
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
    assert tokenizers.Tokenizer.from_file(TOKENIZER).decode(ids[:-1]) == text


@pytest.mark.parametrize("length", [1, 2, 683, 1000, 1025, 2047, 2048, 2049, 10_000])
def test_cuts_fit_their_class(length):
    pieces = list(packing.cut(length, 2048, 0.02))
    assert sum(n for _, n in pieces) == length and all(k * n <= 2048 for k, n in pieces)


# Personal data: every address and number here is made up for the tests.

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and pii.passes_luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def test_plain_findings_equal_the_patterns():
    order = random.Random(5)
    parts = ["a", "b@", "@", ".", "1", "25", "300", "-", " ", "+", "(", ")", "_", "4111 1111 1111 1111", "+1 555 0199 333", "1.2.3.4", "é", " at ", " dot com"]
    for _ in range(5000):
        text = "".join(order.choices(parts, k=order.randint(0, 14)))
        expected = [(m.start(), i, m.end()) for i, k in enumerate(PATTERNS) for m in re.finditer(PATTERNS[k], text) if fits(k, m[0])]
        found = [(start, pii.KINDS.index(kind), end) for kind, start, end, hidden in pii.find_spans(text) if not hidden]
        assert found == sorted(expected), text


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to ann (at) mail [dot] example.com now", "email", "ann (at) mail [dot] example.com"),
        ("ann at example dot com", "email", "ann at example dot com"),
        ("ann at example dot ch", "email", "ann at example dot ch"),
        ("ask john dot doe at example dot com dot then", "email", "john dot doe at example dot com"),
        ("we are at ann at mail dot uni dot example dot com", "email", "ann at mail dot uni dot example dot com"),
        ("john dot doe at example.com", "email", "john dot doe at example.com"),
        ("john dot doe (at) example [dot] internal", "email", "john dot doe (at) example [dot] internal"),
        ("a​nn@exa​mple.com", "email", "a​nn@exa​mple.com"),
        ("аnn@exаmple.com", "email", "аnn@exаmple.com"),
        ("call plus one five five five oh one two three four five six", "phone", "plus one five five five oh one two three four five six"),
        ("card 4111 1111 1111 one 111 it is", "card", "4111 1111 1111 one 111"),
        ("ring +1 five 5 five 0 one 2 three 4 five 6 at noon", "phone", "+1 five 5 five 0 one 2 three 4 five 6"),
        ("host １０.0.0.7 is up", "ip", "１０.0.0.7"),
        ("one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, found):
    start = text.index(found)
    assert pii.find_spans(text) == [(kind, start, start + len(found), True)]


@pytest.mark.parametrize(
    ("whole", "fragment"),
    [
        ("jоhn@example.com", "hn@example.com"),  # the first o is Cyrillic
        ("jane [dot] doe@example.com", "doe@example.com"),
        ("jane@mail.example [dot] com", "jane@mail.example"),
    ],
)
def test_whole_identifiers_are_found_around_plain_fragments(whole, fragment):
    text = f"ask {whole} now"
    start, inner = text.index(whole), text.index(fragment)
    expected = {("email", start, start + len(whole), True), ("email", inner, inner + len(fragment), False)}
    assert set(pii.find_spans(text)) == expected
    assert pii.masked(text) == "ask <EMAIL> now"


def test_plain_prose_has_no_disguises():
    for text in ("We met at noon, dot then.", "Find us at example.com or at the pub.", "Look at the dot in the middle", "Go to a dot, then us at example.com", "one two three", "İİ at İ dot com"):
        assert pii.find_spans(text) == []


def test_masking_odd_rows(spark, odd):
    docs = odd.withColumn("text", F.concat("text", F.lit(" ann@example.com")))
    masked = pii.mask_personal_data(docs).collect()
    assert len(masked) == 7 and sum(r.text is None for r in masked) == 1
    assert all(r.text.endswith(" <EMAIL>") and len(r.text) == r.n_chars for r in masked if r.text is not None)
    found = pii.find_personal_data(docs)
    assert found.count() == 7 and found.where("size(spans) = 1").count() == 6
    assert pii.find_personal_data(docs.limit(0)).count() == 0
