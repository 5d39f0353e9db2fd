"""Streamed byte-pair encoding against the tokenizers library."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from spendlake.llm import bpe, queries

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")


@pytest.fixture(scope="module")
def vocabulary():
    with open(TOKENIZER, encoding="utf-8") as file:
        return file.read()


def test_encoding_and_decoding_equal_the_library(vocabulary):
    own, exact = bpe.Encoder(vocabulary), tokenizers.Tokenizer.from_str(vocabulary)
    joined, order = bpe.Decoder(vocabulary, joined=True), random.Random(1)
    chars = [*map(chr, range(0x250)), *"'''sttrellvm  \n", "<|endoftext|>", "<|startoftext|>", "</w>", *(chr(order.randrange(0x250, 0xD700)) for _ in range(500)), "Σ", "é", "😀"]
    texts = ["".join(order.choices(chars, k=order.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(order.choices("abcdehilnorst", k=3000)) for _ in range(10)]
    texts += ["x" * 100_000, "", "a\x1c--\x1d's", "ΑΣ ΟΔΟΣ", "it's " * 30_000]
    for text in texts:
        ids = exact.encode(text, add_special_tokens=False).ids
        got = own.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids, text[:80]
        assert joined.decode(got) == exact.decode(ids, skip_special_tokens=False)
    assert bpe.Decoder(vocabulary).decode(own.encode("Grüße, 日本 it's")) == "grüße , 日本 it 's "


def test_lookahead_is_enough_for_any_merges(vocabulary):
    """Random merge lists: what stands behind the lookahead never changes a token."""
    order, settings = random.Random(2), json.loads(vocabulary)
    symbols = [t for t in settings["model"]["vocab"] if len(t.removesuffix("</w>")) == 1]
    most = 0
    for _ in range(60):
        known, merges = ["a", "b", "c", "a</w>", "b</w>", "c</w>"], []
        while len(merges) < 40:
            left, right = order.choice([t for t in known if "<" not in t]), order.choice(known)
            if left + right not in known:
                merges.append([left, right])
                known.append(left + right)
        settings["model"] |= {"vocab": {t: i for i, t in enumerate(dict.fromkeys(symbols + known))}, "merges": merges}
        settings["added_tokens"] = []
        small = json.dumps(settings)
        own, exact = bpe.Encoder(small), tokenizers.Tokenizer.from_str(small)
        most = max(most, own.lookahead)
        for size in (1, 5, 30):
            bpe.WINDOW, kept = size + max(own.sizes.values()), bpe.WINDOW
            try:
                for _ in range(20):
                    word = "".join(order.choices("abc", k=200))
                    assert list(own.stream(word.encode())) == exact.encode(word, add_special_tokens=False).ids
            finally:
                bpe.WINDOW = kept
    assert most > 20


def test_round_trip_of_odd_documents(spark, tmp_path, vocabulary):
    rows = [(1, "Hello World"), (1, "Hello World"), (2, None), (3, ""), (4, "y" * 200_000), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    exact = tokenizers.Tokenizer.from_str(vocabulary)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = exact.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(exact.decode(ids, skip_special_tokens=False).encode())))
    found = [tuple(r) for r in queries.token_round_trip(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert bpe.decode_documents(bpe.encode_documents(docs.limit(0), TOKENIZER), TOKENIZER).count() == 0
