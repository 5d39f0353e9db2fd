"""Landed procurement API responses: envelope parsing and record unpacking.

A response row is ``url, status, body, fetched_at``; a 200 body is
``{"count": total, "_embedded": {"<key>": [records...]}, "_links": ...}``.
Definitions used by every procurement job:

* ``resource``    - last segment of the URL path without ``.json``;
* ``crawl``       - the URL with its ``offset`` parameter removed;
* ``page_offset`` - the ``offset`` parameter as an integer;
* successful      - status 200 and the body's ``_embedded`` holds an array
  under the resource's envelope key (case-sensitive);
* counted         - per URL, the successful response fetched last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Envelope key of each API resource (the agency list is capitalised).
ENVELOPE_KEYS = {"orgaos": "Orgaos", "uasgs": "uasgs", "licitacoes": "licitacoes"}

END_MARK = "_end_of_body"
ENVELOPE_SCHEMA = "struct<count:variant,_embedded:struct<{}>,{}:boolean>".format(
    ",".join(f"{key}:array<string>" for key in ENVELOPE_KEYS.values()), END_MARK
)


def resource_of(url: Column) -> Column:
    """``https://host/.../licitacoes.json?offset=0`` -> ``licitacoes``."""
    return F.regexp_extract(url, r"^[^?#]*/([^/?#]+?)(\.json)?(\?|#|$)", 1)


def crawl_of(url: Column) -> Column:
    """The URL without its ``offset`` parameter (other parameters kept)."""
    later = F.regexp_replace(url, r"&offset=[^&#]*", "")
    first_of_many = F.regexp_replace(later, r"\?offset=[^&#]*&", "?")
    return F.regexp_replace(first_of_many, r"\?offset=[^&#]*$", "")


def offset_of(url: Column) -> Column:
    """The ``offset`` parameter as a bigint (NULL when absent or not a number)."""
    raw = F.regexp_extract(url, r"[?&]offset=([^&#]*)", 1)
    return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))


def _records(envelope: Column, resource: Column) -> Column:
    """The record array under the resource's envelope key, else NULL."""
    choice = None
    for name, key in ENVELOPE_KEYS.items():
        branch = envelope["_embedded"][key]
        choice = F.when(resource == name, branch) if choice is None else choice.when(resource == name, branch)
    return choice


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``resource, crawl, page_offset, total, records``
    and ``successful``. Records are the elements' JSON texts.

    The body is parsed inside a generator: filters on the parsed envelope
    (such as ``successful``) then read its result instead of parsing the
    body a second time, while filters on the URL alone still run before
    any body is parsed.
    """
    located = responses.select(
        "url",
        "status",
        "fetched_at",
        resource_of(F.col("url")).alias("resource"),
        crawl_of(F.col("url")).alias("crawl"),
        offset_of(F.col("url")).alias("page_offset"),
        "body",
    )
    # Read as an array of the body and an end mark: a body that is followed by anything else moves or hides the mark.
    marked = F.concat(F.lit("["), F.when(F.col("body").rlike(r"\}\s*$"), F.col("body")), F.lit(f', {{"{END_MARK}": true}}]'))
    only = F.from_json(marked, f"array<{ENVELOPE_SCHEMA}>", {"allowSingleQuotes": "false"})
    parsed = located.select(
        "url",
        "status",
        "fetched_at",
        "resource",
        "crawl",
        "page_offset",
        F.explode(F.array(only)).alias("_bodies"),
    )
    whole = (F.size("_bodies") == 2) & F.get("_bodies", F.lit(1))[END_MARK]
    parsed = parsed.withColumn("_envelope", F.when(whole, F.get("_bodies", F.lit(0))))
    records = _records(F.col("_envelope"), F.col("resource"))
    count = F.col("_envelope")["count"]
    return parsed.select(
        "url",
        "status",
        "fetched_at",
        "resource",
        "crawl",
        "page_offset",
        F.when(F.schema_of_variant(count) == "BIGINT", F.try_variant_get(count, "$", "bigint")).alias("total"),
        records.alias("records"),
        F.coalesce((F.col("status") == 200) & records.isNotNull(), F.lit(False)).alias("successful"),
    )


def successful_pages(responses: DataFrame) -> DataFrame:
    """Responses with no transport error, status 200 and the record array
    under the resource's envelope key (every fetch, not only the latest)."""
    return parse_responses(responses).where(F.col("successful"))


def counted_pages(responses: DataFrame, resource: str | None = None) -> DataFrame:
    """One row per URL: its successful response with the latest fetched_at
    (only URLs of ``resource`` when given, filtered before the shuffle).

    Partial aggregation keeps one candidate per (task, URL) before the
    shuffle, so pages landed many times are reduced locally first.
    """
    parsed = parse_responses(responses)
    if resource is not None:
        parsed = parsed.where(F.col("resource") == resource)
    ok = parsed.where(F.col("successful"))
    latest = F.max(
        F.struct("fetched_at", "resource", "crawl", "page_offset", "total", "records")
    ).alias("p")
    return ok.groupBy("url").agg(latest).select("url", "p.*")


def unpack_records(pages: DataFrame) -> DataFrame:
    """One row per record of the counted pages: ``pos`` is its 0-based
    position in the page and ``doc`` its JSON text."""
    return pages.select(
        "resource",
        "crawl",
        "page_offset",
        "fetched_at",
        F.posexplode("records").alias("pos", "doc"),
    )
