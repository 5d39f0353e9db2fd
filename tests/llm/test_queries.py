"""The jobs over whole tables of a small made-up data folder, against plain computations."""

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from spendlake.llm import queries

WORDS = {"en": "the of and water river house people under light", "pt": "não uma água rio casa pessoas sob luz então"}


def sentence(order, lang, n):
    return " ".join(order.choices(WORDS[lang].split(), k=n)) + "."


@pytest.fixture(scope="module")
def texts():
    """Made-up documents by id: clean ones in two languages, bad ones (every fifth), copies and odd ones."""
    order = random.Random(4)
    found = {i: sentence(order, "en" if i % 2 else "pt", order.randint(20, 80)) for i in range(300)}
    found |= {i: " ".join(order.choices(["BUY", "$$$", "click!!", "win", "xxx"], k=40)) for i in range(0, 300, 5)}
    found |= {300: found[1], 301: found[1] + " end", 302: None, 303: "", 304: " 12 ", 305: "mail ana@example.com or +1 555 010 2030"}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    tables = {
        "documents": (
            [(i, t, ("en" if i % 2 else "pt") if i < 300 and i % 5 else None, "ab"[i % 2], len(t or "")) for i, t in texts.items()],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": ([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int"),
        "pages": (
            [(i, f"https://h/{i}", "<p>" + "ab"[i % 2] * (200 if i < 8 else 5)) for i in range(12)] + [(12, None, None)],
            "page_id long, url string, html string",
        ),
        "embeddings": (
            [(i, [float(x) for x in np.random.default_rng(i % 90).normal(size=6)]) for i in range(120)] + [(150, None), (200, [float("nan")] * 6)],
            "vec_id long, embedding array<float>",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def fold(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


def library(name):
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


def test_packed_documents(spark, folder, texts):
    encoder, seen, filled = library("byte_bpe_50k.json"), {i: 0 for i in texts}, {}
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for r in queries.packed_documents(spark, folder).orderBy("doc_id", "start").collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        seen[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(found) for i, found in ids.items()}
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_token_round_trip(spark, folder, texts):
    encoder = library("word_bpe_49k.json")
    for r in queries.token_round_trip(spark, folder).collect():
        ids = encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        text = encoder.decode(ids, skip_special_tokens=False)
        digests = sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)


def test_page_archive(spark, folder):
    found = {r.page_id: tuple(r)[1:] for r in queries.page_archive(spark, folder).collect()}
    assert len(found) == 13 and found[12] == (0, sha256(b"").hexdigest(), "response", None)
    for i in range(12):
        page = ("<p>" + "ab"[i % 2] * (200 if i < 8 else 5)).encode()
        kind = ("revisit", i % 2) if 2 <= i < 8 else ("response", None)
        assert found[i] == (len(page), sha256(page).hexdigest(), *kind)


def test_personal_data(spark, folder, texts):
    found = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    assert found.keys() == texts.keys()
    r = found[305]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 0, 0, 1) and r.spans == "email:5:20,phone:24:39"
    assert r.base_sha256 == sha256(r.spans.encode()).hexdigest() and found[302].base_sha256 == sha256(b"").hexdigest()


def test_nearest_vectors(spark, folder):
    vectors = {i: np.floor(256 * np.random.default_rng(i % 90).normal(size=6).astype("f4").astype(float)) for i in range(120)}
    expected = set()
    for q in (0, 50, 100):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == expected


def test_near_copy_groups(spark, folder, texts):
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in queries.near_copy_groups(spark, folder).collect()}
    assert found.keys() == texts.keys() and found[302] == found[303] == (0, 302)
    lowest = {i: i for i in found}
    for _ in found:  # spreads the smallest id along all links until nothing changes
        now = {i: min(lowest[j] for j in found if (found[i][0] ^ found[j][0]).bit_count() <= 2) for i in found}
        if now == lowest:
            break
        lowest = now
    assert {i: component for i, (_, component) in found.items()} == lowest


def test_edit_fingerprints(spark, folder, texts):
    found = {r.doc_id: r for r in queries.edit_fingerprints(spark, folder).collect()}
    falling = sorted(texts, reverse=True)
    for i, following in zip(falling, [*falling[1:], falling[0]], strict=True):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[300].fingerprint == found[1].fingerprint != found[3].fingerprint


def test_languages_and_quality_of_held_out_documents(spark, folder, texts):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert languages.keys() == texts.keys()
    assert all(r.held_out == (fold(i, 3) == 1) for i, r in languages.items())
    held_out = [i for i in range(300) if i % 5 and fold(i, 3) == 1]
    assert np.mean([languages[i].lang_pred == ("en" if i % 2 else "pt") for i in held_out]) > 0.95
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[i] or "")) for i, r in languages.items())
    quality = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert quality.keys() == texts.keys()
    assert all(r.held_out == (fold(i, 5) == 0) and r.predicted == (r.score >= 0.3) for i, r in quality.items())
    assert np.mean([quality[i].predicted == (i % 5 > 0) for i in range(300) if fold(i, 5) == 0]) > 0.9


def test_pipeline_stages_take_effect(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    good = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert sum(i in good for i in range(0, 300, 5)) <= 6 and sum(i in good for i in range(300) if i % 5) >= 216
    single = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()}
    assert 1 in single and 300 not in single
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert "ana@" not in masked[305] and "2030" not in masked[305] and masked[1] == texts[1]
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= texts.keys()
