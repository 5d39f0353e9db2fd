"""Credentials in text: candidates and a forest that tells them from look-alikes.

Any long run of credential characters is a candidate, and so is any value
that follows a credential's name. That also catches checksums, identifiers,
long words and settings. A random forest, trained on findings
that people have labelled, removes those by what gives them away: length,
how often the kind of character changes, how rare its letter pairs are, how much
of it is dictionary words, the path, and the words next to it. Scanning and
training use Spark's own functions and its machine-learning library only.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run long enough to be a credential wherever it stands; up to two "=" pad it.
LONG_RUN = r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}+(?![A-Za-z0-9+/_=-]))?"
_QUOTE = "[\"'`]"
_NAME = r"[\w.+/-]"
_NAMED = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|key|credential)"
# A name, then "=", ":", "=>", ":=" or ">"; a quoted value may also follow "is" or nothing, and an option's value a space.
_ASSIGNED = (
    rf"(?<!{_NAME})(?={_NAME}*?{_NAMED})(?:--{_NAME}++\s++(?![=:-])"
    rf"|{_NAME}++{_QUOTE}?+\]?+\s*+(?:(?::=|=>|={{1,3}}+|[:>])\s*+|(?:is\s++)?+(?={_QUOTE})))"
)
# Punctuation that may end an unquoted value belongs to it only where the value goes on and no further "name=" begins.
_CLOSING = r"""["'`,;&<>()\[\]{}]"""
_UNQUOTED = rf"""(?:[^\s"'`,;&<>()\[\]{{}}]|(?!</){_CLOSING}++(?!\s|$|[\w.-]++{_QUOTE}?\s*+[=:]))++"""
#: Both kinds of candidate; group 1 is what comes before the candidate in the match.
CANDIDATES = (
    rf"()(?<![A-Za-z0-9+/_-]){LONG_RUN}",
    rf"({_ASSIGNED}({_QUOTE}?+))(?:(?:(?!\2)[^\\]|(?!\2)\\.)++(?=\2)|{_UNQUOTED})",
)
#: Between two characters of different kinds: lower case, upper case, digit, other.
CHANGE = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
SHARES = ["length", "digits", "capitals", "variety", "changes", "pairs", "words", "assigned", "quoted", "test_path", "config_path"]
BEFORE, AFTER = 60, 30


def common_words(vocabulary: str, size: int = 4000) -> list[str]:
    """The first ``size`` lower-case words of four letters or more in a byte-level
    BPE tokenizer JSON, whose ids follow the frequency of the words."""
    ids = json.loads(vocabulary)["model"]["vocab"]
    words = (t[1:].lower() for t in sorted(ids, key=ids.get) if t[0] == "Ġ" and t[1:].isalpha() and t[1:].isascii())
    return list(dict.fromkeys(w for w in words if len(w) > 3))[:size]


def _pair_costs(words: Iterable[str]) -> str:
    """Minus log2 of each letter pair's share in the words, 26 x 26, as JSON."""
    pairs = Counter(a + b for w in words for a, b in zip(w, w[1:], strict=False))
    total = sum(pairs.values()) + 676
    letters = "abcdefghijklmnopqrstuvwxyz"
    return json.dumps([round(-math.log2((pairs[a + b] + 1) / total), 3) for a in letters for b in letters])


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, path, line, start, candidate, before, after``: every candidate
    of the whole texts, with its line (from 1), its place there (from 0, in
    code points) and the text around it on the line. A long run within a named
    value is a candidate of its own. Null texts have none."""
    lines = docs.select(
        F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), F.posexplode(F.split(text_col, "\n")).alias("line", "value")
    )
    matches = lambda pattern: F.struct(
        F.regexp_extract_all("value", F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all("value", F.lit(pattern), F.lit(1)).alias("lead"),
        F.split("value", pattern, -1).alias("between"),
    )
    parts = lines.where(F.col("value").rlike(CANDIDATES[0]) | F.col("value").rlike(CANDIDATES[1])).select(
        "doc_id", "path", (F.col("line") + 1).alias("line"), "value", F.inline(F.array(*map(matches, CANDIDATES)))
    )
    each = parts.select("*", F.posexplode("found").alias("at", "match"))
    length = lambda texts, n: F.aggregate(F.slice(texts, 1, n), F.lit(0), lambda sum, t: sum + F.char_length(t))
    lead = F.char_length(F.get("lead", "at"))
    placed = each.select(
        "doc_id",
        "path",
        "line",
        (length("between", F.col("at") + 1) + length("found", F.col("at")) + lead).alias("start"),
        F.substr("match", lead + 1).alias("candidate"),
        "value",
        (lead > 0).alias("named"),
    )
    # A named value that is a long run has been found as one.
    return placed.where(~F.col("named") | ~F.col("candidate").rlike(rf"^{LONG_RUN}\z")).select(
        "doc_id",
        "path",
        "line",
        "start",
        "candidate",
        F.right(F.left("value", F.col("start")), F.lit(BEFORE)).alias("before"),
        F.substr("value", F.col("start") + F.char_length("candidate") + 1, F.lit(AFTER)).alias("after"),
    )


def _described(candidates: DataFrame, words: list[str]) -> DataFrame:
    """The candidates with the columns the forest reads."""
    text, size = F.col("candidate"), F.char_length("candidate")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    costs = F.from_json(F.lit(_pair_costs(words)), "array<double>")
    low = F.lower(text)
    pairs = F.filter(F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.substr(low, i, F.lit(2))), lambda p: p.rlike("^[a-z]{2}$"))
    cost = lambda p: F.get(costs, (F.ascii(p) - 97) * 26 + F.ascii(F.substr(p, F.lit(2), F.lit(1))) - 97)
    spelled = F.filter(F.split(F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")), "[^a-z]+"), lambda w: w.isin(words))
    path = F.lower(F.coalesce("path", F.lit("")))
    near = F.lower(F.concat_ws(" ", "before", "after"))
    columns = {
        "length": F.log2(size.cast("double")),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(text, ""))) / size,
        "changes": share(CHANGE),
        "pairs": F.coalesce(F.aggregate(pairs, F.lit(0.0), lambda sum, p: sum + cost(p)) / F.nullif(F.size(pairs), F.lit(0)), F.lit(0.0)),
        "words": F.aggregate(spelled, F.lit(0), lambda sum, w: sum + F.char_length(w)) / size,
        "assigned": F.col("before").rlike(r"[=:]\s*[\"'`]?$").cast("double"),
        "quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double"),
        "test_path": path.rlike("test|example|sample|mock|fixture|doc").cast("double"),
        "config_path": path.rlike(r"\.(env|ya?ml|json|ini|toml|cfg|conf|properties|tf)$|config|secret").cast("double"),
        "neighbours": F.filter(F.split(near, "[^a-z]+"), lambda w: w != ""),
    }
    return candidates.withColumns(columns)


def fit_forest(labelled: DataFrame, words: list[str], trees: int = 40, depth: int = 8, seed: int = 1) -> PipelineModel | None:
    """Train on ``labelled`` findings: ``path, candidate, before, after`` and
    ``is_secret`` (boolean); findings without a label are left out. Without any
    label there is no forest."""
    known = labelled.where("is_secret is not null and candidate is not null")
    if known.isEmpty():
        return None
    rows = _described(known, words)
    stages = [
        HashingTF(inputCol="neighbours", outputCol="near", numFeatures=128, binary=True),
        VectorAssembler(inputCols=[*SHARES, "near"], outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed),
    ]
    return Pipeline(stages=stages).fit(rows.withColumn("label", F.col("is_secret").cast("double")))


def score_candidates(candidates: DataFrame, forest: PipelineModel | None, words: list[str]) -> DataFrame:
    """The candidates with ``score``, the share of the forest that calls each a
    secret; without a forest each may be one and scores 1."""
    if forest is None:
        return candidates.withColumn("score", F.lit(1.0))
    scored = forest.transform(_described(candidates, words))
    chances = vector_to_array("probability")
    # A forest that has seen one class only has a single chance, that of "no secret" or of the class it knows.
    return scored.select(*candidates.columns, F.coalesce(F.get(chances, 1), F.lit(0.0)).alias("score"))


def scan_secrets(docs: DataFrame, labelled: DataFrame, words: list[str], threshold: float = 0.5) -> DataFrame:
    """``doc_id, line, start, length, preview, digest, score, is_secret`` of
    every candidate in ``docs``. The text of a finding isn't repeated: it is
    told by its SHA-256 and its first characters, four at most and no more than
    a quarter of it. Repeated documents repeat their findings."""
    forest = fit_forest(labelled, words)
    scored = score_candidates(find_candidates(docs), forest, words)
    return scored.select(
        "doc_id",
        "line",
        "start",
        F.char_length("candidate").alias("length"),
        F.left("candidate", F.least(F.lit(4), F.floor(F.char_length("candidate") / 4).cast("int"))).alias("preview"),
        F.sha2("candidate", 256).alias("digest"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )
