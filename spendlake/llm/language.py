"""Language identification by averaged subword embeddings.

Every subword (two to four letters, word edges included) is hashed to an
embedding; a text is the average of its subwords' embeddings, and a linear
softmax turns it into language probabilities. Embeddings and softmax are
trained together by stochastic gradient descent. Because the model is linear
in the average, prediction folds both into one table of language scores per
subword. The probabilities are calibrated on documents kept out of the
training, as is the threshold under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 16
WIDTHS = (2, 3, 4)
AT_ONCE = 1 << 20
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Language scores by subword, divided by the calibrated temperature.
    table: np.ndarray
    #: Least probability of an accepted prediction.
    accept: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of each code point that is a letter, else a space."""
    low = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x323B0)]
    return np.array([*low, 32], np.uint32)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of a text, a stretch at a time."""
    for start in range(0, len(text), AT_ONCE):
        codes = np.frombuffer(text[start : start + AT_ONCE].encode("utf-32-le"), np.uint32)
        table = _letters()
        codes = np.concatenate([[32], table[np.minimum(codes, len(table) - 1)], [32]]).astype(np.uint32)
        letter = codes != 32
        if not letter.any():
            continue
        grams = codes
        for width in range(2, max(WIDTHS) + 1):
            grams = grams[:-1] * np.uint32(0x01000193) ^ codes[width - 1 :]
            if width in WIDTHS:
                # Edges may be spaces; what lies between them must be letters.
                inner = np.ones(len(grams), bool)
                for at in range(1, width - 1):
                    inner &= letter[at : at + len(grams)]
                if width == 2:
                    inner = letter[:-1] | letter[1:]
                yield (grams[inner] * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """(language, probability); ``und`` with 0 for a text without letters."""
    total, count = np.zeros(len(model.languages)), 0
    for buckets in subwords(text or ""):
        total += model.table[buckets].sum(axis=0, dtype=np.float64)
        count += len(buckets)
    if not count or not model.languages:
        return UNDETERMINED, 0.0
    chances = _probabilities(total / count)
    return model.languages[int(chances.argmax())], float(chances.max())


def _snippets(texts: list[str], labels: np.ndarray, order: np.random.Generator, fewest: int = 100) -> tuple[list[str], np.ndarray]:
    """The texts and, for short input, random stretches of 20 to 200 characters:
    one of each text, and more where a language has under ``fewest`` texts."""
    each = np.maximum(1, fewest // np.bincount(labels, minlength=1))[labels] if len(labels) else labels
    cuts = []
    for at in np.repeat(np.arange(len(texts)), each):
        start = int(order.integers(max(1, len(texts[at]) - 100)))
        cuts.append(texts[at][start : start + int(order.integers(20, 200))])
    return texts + cuts, np.concatenate([labels, np.repeat(labels, each)])


def train(texts: list[str], languages: list[str], width: int = 16, epochs: int = 8, rate: float = 2.0, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts; calibrate the
    temperature and the rejection threshold (99% of accepted predictions
    right) on the rest."""
    names = tuple(sorted(set(languages)))
    order = np.random.default_rng(seed)
    texts, labels = _snippets(texts, np.array([names.index(x) for x in languages], int), order)
    examples = []
    for text, label in zip(texts, labels, strict=True):
        if parts := list(subwords(text)):
            buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
            examples.append((buckets, (counts / counts.sum()).astype(np.float32), int(label)))
    order.shuffle(examples)
    held, own = examples[: len(examples) // 5], examples[len(examples) // 5 :]
    embeddings = order.normal(0, 1 / width, (1 << BITS, width)).astype(np.float32)
    softmax = np.zeros((width, len(names)), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in order.permutation(len(own)):
            buckets, shares, label = own[at]
            average = shares @ embeddings[buckets]
            error = _probabilities(average @ softmax)
            error[label] -= 1
            back = softmax @ error
            softmax -= step * 0.1 * np.outer(average, error)
            embeddings[buckets] -= step * 10 * np.outer(shares, back)
    table = embeddings @ softmax
    if not held:
        return LanguageModel(names, table, 0.0)
    scores = np.array([shares @ table[buckets] for buckets, shares, _ in held])
    truth = np.array([label for _, _, label in held])
    loss = lambda t: -np.log(_probabilities(scores / t)[range(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    chances = _probabilities(scores / temperature)
    sure = np.argsort(-chances.max(axis=1))
    right = np.cumsum(chances.argmax(axis=1)[sure] == truth[sure]) / np.arange(1, len(sure) + 1)
    kept = np.nonzero(right >= 0.99)[0]
    accept = float(chances.max(axis=1)[sure[kept[-1]]]) if len(kept) else 1.0
    return LanguageModel(names, (table / temperature).astype(np.float32), accept)


def fit_languages(docs: DataFrame, size: int = 4000, least: int = 50, longest: int = 20000, seed: int = 1) -> LanguageModel:
    """Train on a sample of ``docs`` (doc_id, text, lang), a stretch of at most
    ``longest`` characters of each.

    The sample holds ``size`` documents or, with many languages, ``least`` of
    each; all languages get the same share, so that rare ones are learnt too.
    Rows without a language or letters teach nothing.
    """
    labelled = docs.where("lang is not null and length(text) > 0 and doc_id is not null")
    languages = labelled.select("lang").distinct().count()
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranked = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
    ids = ranked.where(F.col("place") <= max(least, size // max(1, languages))).select("doc_id")
    begin = F.pmod(order, F.greatest(F.lit(1), F.char_length("text") - longest + 1)) + 1
    stretch = F.substr("text", begin.cast("int"), F.lit(longest))
    rows = labelled.join(F.broadcast(ids), "doc_id", "left_semi").select(stretch.alias("text"), "lang").collect()
    return train([r.text for r in rows], [r.lang for r in rows], seed=seed)


PREDICTED = "doc_id bigint, lang_pred string, score double, accepted boolean"


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every whole text of ``docs``.

    ``score`` is the calibrated probability. ``accepted`` is false where it is
    under the model's threshold, and for ``und``: a text that is null, has no
    letters, or meets a model that has learnt no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py(), model) for t in batch.column(1)]
            names, scores = [f[0] for f in found], [f[1] for f in found]
            accepted = [n != UNDETERMINED and s >= model.accept for n, s in found]
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PREDICTED)
