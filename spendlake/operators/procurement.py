"""Procurement collections (agencies, purchasing units, tenders) unpacked
from landed API pages, and the checks and reports built on them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.directory import fold_text, folded
from spendlake.sources.pages import counted_pages, parse_responses, successful_pages, unpack_records
from spendlake.sources.storage import checkpoint_root, staged


def _documents(responses: DataFrame, resource: str) -> DataFrame:
    return unpack_records(counted_pages(responses, resource))


def _with_fields(docs: DataFrame, schema: str) -> DataFrame:
    """Add ``_f``, the document parsed with ``schema``, through a generator,
    so filters on the fields read the parsed value instead of parsing the
    document again."""
    return docs.select("*", F.explode(F.array(F.from_json("doc", schema))).alias("_f"))


def _iso_date(text) -> F.Column:
    """Date from the first ten characters when they form a valid yyyy-mm-dd."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def agency_load(responses: DataFrame) -> DataFrame:
    """Agency collection: one row per element of the ``Orgaos`` arrays of the
    counted agency pages, with ``codigo`` (integer) and ``nome`` read out."""
    docs = _with_fields(_documents(responses, "orgaos"), "struct<codigo:bigint,nome:string>")
    fields = F.col("_f")
    return docs.select(
        "crawl", "page_offset", "pos", fields["codigo"].alias("codigo"), fields["nome"].alias("nome"), "doc"
    )


def unit_load(responses: DataFrame, start: int = 0) -> DataFrame:
    """Unit collection: elements of the counted ``uasgs`` pages whose record
    offset (page offset + position) is at least ``start``."""
    docs = _documents(responses, "uasgs").where(F.col("page_offset") + F.col("pos") >= start)
    docs = _with_fields(docs, "struct<id:bigint,nome:string,id_orgao:bigint>")
    fields = F.col("_f")
    return docs.select(
        "crawl",
        "page_offset",
        "pos",
        fields["id"].alias("id"),
        fields["nome"].alias("nome"),
        fields["id_orgao"].alias("id_orgao"),
        "doc",
    )


def tender_load(responses: DataFrame) -> DataFrame:
    """Tender collection from every tender crawl (full and per unit); a tender
    landed by two crawls gives two rows."""
    return _tenders(_documents(responses, "licitacoes"))


def _tenders(records: DataFrame) -> DataFrame:
    """Tender records with the fields that the collection reads out."""
    docs = _with_fields(records, "struct<id:bigint,uasg:bigint,situacao_aviso:string,data_publicacao:string>")
    fields = F.col("_f")
    return docs.select(
        "crawl",
        "page_offset",
        "pos",
        "fetched_at",
        fields["id"].alias("id"),
        fields["uasg"].alias("uasg"),
        fields["situacao_aviso"].alias("situacao_aviso"),
        _iso_date(fields["data_publicacao"]).alias("data_publicacao"),
        "doc",
    )


def tender_upsert(tenders: DataFrame, keep_places: bool = False) -> DataFrame:
    """One row per tender id: the version fetched last; ties go to the
    greater crawl, then page offset, then position. Deterministic, so a
    rerun on the same input gives the same table. ``keep_places`` adds the
    ``page_offset`` and ``pos`` that later merges need."""
    places = ["v.page_offset", "v.pos"] if keep_places else []
    latest = F.max(
        F.struct("fetched_at", "crawl", "page_offset", "pos", "uasg", "situacao_aviso", "data_publicacao", "doc")
    ).alias("v")
    return (
        tenders.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest)
        .select(
            "id", "v.uasg", "v.situacao_aviso", "v.data_publicacao", "v.fetched_at", "v.crawl", "v.doc", *places
        )
    )


def upsert_tenders(current: DataFrame, tenders: DataFrame) -> DataFrame:
    """Merge new tender rows into an existing keyed table: new ids are
    inserted, older versions replaced. Applying the same input twice leaves
    the table unchanged.

    A table that was built with ``keep_places`` breaks ties of fetch time and
    crawl as one load of all rows would; without those columns such a tie
    keeps the stored version."""
    places = "pos" in current.columns
    stored = current if places else current.withColumns({"page_offset": F.lit(None).cast("bigint"), "pos": F.lit(None).cast("int")})
    versions = stored.unionByName(tender_upsert(tenders, keep_places=places), allowMissingColumns=True)
    return tender_upsert(versions, keep_places=places)


def unit_tenders(units: DataFrame, tenders: DataFrame, unit_ids: Iterable[int] = (10020,)) -> DataFrame:
    """Tenders of the selected units (ids listed and present in the unit
    collection), each tender row at most once.

    The selected id set has at most ``len(unit_ids)`` rows, a proven bound,
    so it is broadcast to a left-semi join.
    """
    ids = [int(i) for i in unit_ids]
    selected = units.where(F.col("id").isin(ids)).select("id").distinct()
    return tenders.join(F.broadcast(selected), tenders["uasg"] == selected["id"], "left_semi")


def find_documents(collection: DataFrame, path: str, value, value_type: str = "bigint") -> DataFrame:
    """Documents whose field at JSON ``path`` (for example ``$.id``) equals
    ``value`` once read as ``value_type``; documents where the field is
    absent, null or of another type never match."""
    field_value = F.try_variant_get(F.try_parse_json("doc"), path, value_type)
    return collection.where(field_value == F.lit(value).cast(value_type))


def published_since(collection: DataFrame, since: str, path: str = "$.data_publicacao") -> DataFrame:
    """Documents whose date at ``path`` (first ten characters, yyyy-mm-dd)
    is on or after ``since``; documents without a valid date are excluded."""
    text = F.try_variant_get(F.try_parse_json("doc"), path, "string")
    return collection.where(_iso_date(text) >= F.lit(since).cast("date"))


def unit_lookup(units: DataFrame, value: int = 10020, field: str = "id") -> DataFrame:
    """Unit documents whose numeric ``field`` equals ``value`` (all copies)."""
    return units.where(F.col(field) == F.lit(value))


def tenders_since(tenders: DataFrame, since: str = "2010-01-01") -> DataFrame:
    """Tenders published on or after ``since``; undated tenders excluded."""
    return tenders.where(F.col("data_publicacao") >= F.lit(since).cast("date"))


def combine_collections(*collections: DataFrame) -> DataFrame:
    """UNION ALL of document collections; duplicates stay."""
    out = collections[0]
    for other in collections[1:]:
        out = out.unionByName(other)
    return out


def crawl_progress(responses: DataFrame) -> DataFrame:
    """Per crawl: first offset, counted pages and records, the total announced
    by the first page, the next offset to request and whether it finished
    (reached the total with no gap)."""
    pages = counted_pages(responses).withColumn("n", F.size("records"))
    agg = pages.groupBy("crawl").agg(
        F.first("resource").alias("resource"),
        F.min(F.struct("page_offset", "total")).alias("first"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").cast("bigint").alias("records"),
        F.max(F.col("page_offset") + F.col("n")).alias("next_offset"),
    )
    first_offset = F.col("first.page_offset")
    total = F.col("first.total")
    complete = (F.col("next_offset") >= total) & (first_offset + F.col("records") == F.col("next_offset"))
    return agg.select(
        "crawl",
        "resource",
        first_offset.alias("first_offset"),
        "pages",
        "records",
        total.alias("total"),
        "next_offset",
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def crawl_gaps(responses: DataFrame, partitions: int | None = None) -> DataFrame:
    """Record ranges ``[gap_start, gap_end)`` each crawl is missing between its
    first offset and the larger of its next offset and announced total. A
    page covers ``[page_offset, page_offset + records)``; an empty page
    covers nothing.

    One crawl can hold most pages, so the pages are not ordered in one task:
    they are range-partitioned by (crawl, offset), each partition reports the
    furthest offset its pages cover per crawl, a prefix maximum over those
    small summaries gives every partition the coverage of the partitions
    before it, and a window then follows the pages of each partition in order. A
    trailing gap runs from the final coverage up to the end of the range.
    """
    spark = responses.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = counted_pages(responses).select(
        "crawl", "page_offset", "total", (F.col("page_offset") + F.size("records")).alias("end")
    ).where(F.col("page_offset").isNotNull())
    ranged = (
        pages.repartitionByRange(n, "crawl", "page_offset").withColumn("pid", F.spark_partition_id()).checkpoint()
    )
    nonempty = F.col("end") > F.col("page_offset")
    crawls = ranged.groupBy("crawl").agg(
        F.min("page_offset").alias("first"),
        F.max("end").alias("next_offset"),
        F.min(F.struct("page_offset", "total"))["total"].alias("total"),
        F.max(F.when(nonempty, F.col("end"))).alias("covered_end"),
    )
    filled = ranged.where(nonempty)
    local = filled.groupBy("pid", "crawl").agg(F.max("end").alias("local_end"))
    before = Window.partitionBy("crawl").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = local.select("pid", "crawl", F.max("local_end").over(before).alias("covered_prev"))
    # Within a partition, what the pages before this one cover, on top of what earlier partitions do.
    earlier = Window.partitionBy("pid", "crawl").orderBy("page_offset", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_before = F.greatest("first", F.coalesce("covered_prev", "first"), F.coalesce("covered_here", "first"))
    inner = (
        filled.withColumn("covered_here", F.max("end").over(earlier))
        .join(prefix, ["pid", "crawl"])
        .join(crawls.select("crawl", "first"), "crawl")
        .select("crawl", covered_before.alias("gap_start"), F.col("page_offset").alias("gap_end"))
        .where("gap_end > gap_start")
    )
    covered = F.greatest("first", F.coalesce("covered_end", "first"))
    hi = F.greatest("next_offset", F.coalesce("total", "next_offset"))
    trailing = crawls.where(hi > covered).select("crawl", covered.alias("gap_start"), hi.alias("gap_end"))
    return inner.unionByName(trailing)


def failed_responses(responses: DataFrame) -> DataFrame:
    """Every response that could not be used, with its failure kind and
    whether a later successful fetch of the same URL exists."""
    # The outcomes are narrow: they are written once, and the bodies parsed once.
    outcomes = parse_responses(responses).select("url", "fetched_at", "status", "successful")
    parsed = staged(outcomes, "response_outcomes")
    last_success = (
        parsed.where(F.col("successful")).groupBy("url").agg(F.max("fetched_at").alias("last_success"))
    )
    reason = (
        F.when(F.col("status").isNull(), F.lit("transport_error"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .otherwise(F.lit("bad_body"))
    )
    failures = parsed.where(~F.col("successful")).select("url", "fetched_at", "status", reason.alias("reason"))
    return failures.join(last_success, "url", "left").select(
        "url",
        "fetched_at",
        "status",
        "reason",
        F.coalesce(F.col("last_success") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def units_without_tenders(units: DataFrame, tenders: DataFrame) -> DataFrame:
    """Unit ids with no tender whose ``uasg`` equals them; ``nome`` from the
    unit's document at the greatest (page_offset, pos)."""
    latest = (
        units.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("page_offset", "pos", "crawl", "nome"))["nome"].alias("nome"))
    )
    used = tenders.where(F.col("uasg").isNotNull()).select(F.col("uasg").alias("id")).distinct()
    return latest.join(used, "id", "left_anti")


def orphan_tenders(upserted: DataFrame, units: DataFrame) -> DataFrame:
    """Tenders whose unit is missing or not in the unit collection."""
    unit_ids = units.where(F.col("id").isNotNull()).select("id").distinct()
    return upserted.join(unit_ids, upserted["uasg"] == unit_ids["id"], "left_anti").select(
        "id", "uasg", "data_publicacao"
    )


def tenders_by_unit_month(upserted: DataFrame) -> DataFrame:
    """Tenders per (unit, publication month ``yyyy-MM``); NULLs form groups."""
    month = F.date_format("data_publicacao", "yyyy-MM")
    return upserted.groupBy("uasg", month.alias("month")).agg(F.count(F.lit(1)).alias("tenders"))


def unit_agencies(units: DataFrame) -> DataFrame:
    """Each unit id's agency, from its document at the greatest (page_offset, pos)."""
    return (
        units.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("page_offset", "pos", "crawl", "id_orgao"))["id_orgao"].alias("id_orgao"))
    )


def agency_tender_rollup(upserted: DataFrame, units: DataFrame) -> DataFrame:
    """Tender counts by (agency, status) with agency subtotals and a grand
    total (ROLLUP); a tender's agency comes through its unit."""
    agencies = unit_agencies(units)
    linked = upserted.join(agencies, upserted["uasg"] == agencies["id"], "left").select(
        "id_orgao", "situacao_aviso"
    )
    rolled = linked.rollup("id_orgao", "situacao_aviso").agg(
        F.count(F.lit(1)).alias("tenders"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "agency").otherwise("all")
    return rolled.select(level.alias("level"), "id_orgao", "situacao_aviso", "tenders")


def tender_status_changes(tenders: DataFrame) -> DataFrame:
    """Tenders whose status differs between landed copies: the status of the
    earliest and of the latest copy, and the number of copies."""
    order = F.struct("fetched_at", "crawl", "page_offset", "pos", "situacao_aviso")
    per = (
        tenders.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.size(F.collect_set(F.struct("situacao_aviso"))).alias("statuses"),
            F.min(order)["situacao_aviso"].alias("first_status"),
            F.max(order)["situacao_aviso"].alias("last_status"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    return per.where(F.col("statuses") >= 2).select("id", "first_status", "last_status", "copies")


def tender_history(responses: DataFrame) -> DataFrame:
    """Every version of each tender with the period in which it held.

    All successful fetches count, replaced ones included. Of several records of
    a tender in fetches of the same time the one with the greatest crawl, page
    offset and position counts. A version lasts until a fetch shows different
    content, compared as JSON values; ``valid_to`` is null for the last one.
    """
    pages = successful_pages(responses).where(F.col("resource") == "licitacoes")
    fields = ["crawl", "page_offset", "pos", "uasg", "situacao_aviso", "data_publicacao", "doc"]
    seen = (
        _tenders(unpack_records(pages))
        .where(F.col("id").isNotNull())
        .groupBy("id", "fetched_at")
        .agg(F.max(F.struct(*fields)).alias("v"))
    )
    # VARIANT objects keep their keys sorted, so equal values print alike.
    value = F.coalesce(F.to_json(F.try_parse_json("v.doc")), F.col("v.doc"))
    order = Window.partitionBy("id").orderBy("fetched_at")
    versions = (
        seen.withColumn("value", value)
        .withColumn("before", F.lag("value").over(order))
        .where(~F.col("value").eqNullSafe(F.col("before")))
    )
    return versions.select(
        "id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        "v.uasg",
        "v.situacao_aviso",
        "v.data_publicacao",
        "v.doc",
    )


def latest_agency_names(agencies: DataFrame) -> DataFrame:
    """``codigo, agency_name`` of each agency, from its document at the greatest (page_offset, pos)."""
    latest = F.max(F.struct("page_offset", "pos", "crawl", "nome"))["nome"].alias("agency_name")
    return agencies.where(F.col("codigo").isNotNull()).groupBy("codigo").agg(latest)


def agency_cards_and_tenders(typed: DataFrame, upserted: DataFrame, units: DataFrame, agencies: DataFrame) -> DataFrame:
    """Card spending next to published tenders per agency and year.

    Tenders are linked to agencies through their units and dated by their
    publication; those without an agency or a date form groups of their own.
    """
    no_tenders, no_amount = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(28,2)")
    cards = typed.groupBy(F.col("agency_code").cast("bigint").alias("agency_code"), F.col("statement_year").alias("year")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"), no_tenders.alias("tenders")
    )
    owners = unit_agencies(units)
    linked = upserted.join(owners, upserted["uasg"] == owners["id"], "left")
    tenders = linked.groupBy(F.col("id_orgao").alias("agency_code"), F.year("data_publicacao").alias("year")).agg(
        no_tenders.alias("transactions"), no_amount.alias("amount"), F.count(F.lit(1)).alias("tenders")
    )
    both = cards.unionByName(tenders).groupBy("agency_code", "year").agg(
        F.sum("transactions").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("tenders").alias("tenders")
    )
    names = latest_agency_names(agencies)
    named = both.join(names, both["agency_code"] == names["codigo"], "left")
    return named.select("agency_code", "year", "agency_name", "transactions", "amount", "tenders")


def tender_agency_as_of(upserted: DataFrame, units: DataFrame, typed: DataFrame) -> DataFrame:
    """Each tender with its agency's name and parent agency at publication.

    The names are those of the agency's latest statement month up to that of
    the publication: the combination that most of that month's transactions
    carry, on a tie the smallest. Without an agency, a date or so early a month
    they are null.

    Only the distinct pairs of agency and month are matched in order, so the
    longest run of rows is as long as the calendar; the tenders then meet the
    result by equality.
    """
    owners = unit_agencies(units)
    month = F.struct(F.year("data_publicacao").alias("statement_year"), F.month("data_publicacao").alias("statement_month"))
    tenders = upserted.join(owners, upserted["uasg"] == owners["id"], "left").select(
        upserted["id"], "data_publicacao", F.col("id_orgao").alias("agency_code"), F.when(F.col("data_publicacao").isNotNull(), month).alias("asked")
    )
    names = ["agency_name", "parent_agency_code", "parent_agency_name"]
    agency, when = F.col("agency_code").cast("bigint").alias("agency_code"), F.struct("statement_year", "statement_month").alias("asked")
    used = typed.groupBy(agency, when, *names).agg(F.count(F.lit(1)).alias("n"))
    held = used.groupBy("agency_code", "asked").agg(F.min(F.struct(-F.col("n"), *names)).alias("names"))
    held = held.withColumn("names", F.struct("asked.*", *(F.col("names")[name].alias(name) for name in names)))
    asked = tenders.where("agency_code is not null and asked is not null").select("agency_code", "asked").distinct()
    order = Window.partitionBy("agency_code").orderBy("asked", F.col("names").isNull())
    both = held.unionByName(asked, allowMissingColumns=True).withColumn("latest", F.last("names", ignorenulls=True).over(order))
    answers = both.where("names is null and latest is not null").select("agency_code", "asked", "latest")
    return tenders.join(answers, ["agency_code", "asked"], "left").select(
        "id", "data_publicacao", "agency_code", "latest.statement_year", "latest.statement_month", *(f"latest.{name}" for name in names)
    )


#: Saturation and length normalisation of the relevance score.
K1, B = 1.2, 0.75


def tender_search(upserted: DataFrame, text: str) -> DataFrame:
    """Tenders whose ``objeto`` has a word of ``text``, with their relevance
    (Okapi BM25). Words are runs of letters and numbers without case and accents.

    A text without any word finds nothing. Only the counts of the searched
    words and the length of each tender are kept, so one pass over the
    documents feeds the statistics and the scores.
    """
    wanted = sorted(set(re.findall(r"[^\W_]+", fold_text(text))))
    objeto = F.from_json("doc", "struct<objeto:string>", {"allowSingleQuotes": "false"})["objeto"]
    is_text = F.schema_of_variant(F.try_variant_get(F.try_parse_json("doc"), "$.objeto", "variant")) == "STRING"
    told = upserted.select("id", "uasg", F.when(is_text, objeto).alias("objeto"))
    words = F.regexp_extract_all(F.col("folded"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    counts = F.array(*(F.size(F.filter("words", lambda w: w == word)) for word in wanted)).cast("array<int>")
    counted = staged(
        told.withColumn("folded", folded("objeto")).withColumn("words", words).where(F.size("words") > 0)
        .select("id", "uasg", "objeto", F.size("words").alias("length"), counts.alias("counts")),
        "tender_words",
    )
    totals = counted.agg(
        F.count(F.lit(1)).alias("tenders"),
        F.avg("length").alias("mean"),
        F.array(*(F.count_if(F.get("counts", F.lit(i)) > 0) for i in range(len(wanted)))).cast("array<bigint>").alias("having"),
    ).first()
    score = F.lit(0.0)
    for i, having in enumerate(totals.having):
        weight = math.log(1 + (totals.tenders - having + 0.5) / (having + 0.5))
        often = F.get("counts", F.lit(i))
        damped = often + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(totals.mean or 1.0)
        score = score + weight * (K1 + 1) * often / damped
    return counted.where(F.exists("counts", lambda n: n > 0)).select("id", "uasg", "objeto", score.alias("score"))


def document_field_profile(collections: DataFrame) -> DataFrame:
    """Every field path per collection with its JSON type and the number of
    documents in which the path has that type.

    ``collections`` holds ``collection, doc_key, doc``. Documents are parsed
    to VARIANT once, then walked one level per round with
    ``variant_explode`` (a lateral join, narrow) until a level has no object
    or array. Every level is written to the checkpoint folder, so a round
    starts from the level before it and not from the documents. Object keys
    join with ``.`` and array elements add ``[]``; of a repeated key the last
    value counts. Per-document deduplication runs map-side before the
    counting shuffle.
    """
    spark = collections.sparkSession
    checkpoint_root(spark)
    repeated_keys = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(repeated_keys)
    spark.conf.set(repeated_keys, "true")
    try:
        level = (
            collections.select("collection", "doc_key", F.lit("").alias("path"), F.try_parse_json("doc").alias("v"))
            .where(F.col("v").isNotNull())
            .checkpoint()
        )
    finally:
        spark.conf.set(repeated_keys, before)
    kind = F.schema_of_variant("v")
    json_type = (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )
    child_path = (
        F.when(F.col("key").isNull(), F.concat(F.col("path"), F.lit("[]")))
        .when(F.col("path") == "", F.col("key"))
        .otherwise(F.concat(F.col("path"), F.lit("."), F.col("key")))
    )
    seen = []
    while not level.isEmpty():
        exploded = level.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
        children = exploded.select("collection", "doc_key", child_path.alias("path"), F.col("value").alias("v"))
        nodes = children.withColumn("json_type", json_type).checkpoint()
        seen.append(nodes.select("collection", "doc_key", "path", "json_type"))
        nested = F.col("json_type").isin("object", "array")
        level = nodes.where(nested).select("collection", "doc_key", "path", "v")
    if not seen:
        return spark.createDataFrame([], "collection string, path string, json_type string, documents bigint")
    # A key that holds a dot can give a path of one level the name of a deeper one: documents are told apart over all levels.
    every = combine_collections(*seen).distinct()
    return every.groupBy("collection", "path", "json_type").agg(F.count(F.lit(1)).alias("documents"))
