"""Procurement jobs over the landed API responses (``api_responses``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import procurement as pr
from spendlake.plans.statements import TYPED_TRANSACTIONS_SQL, typed
from spendlake.sources import sinks
from spendlake.sources.storage import list_children, run_folder
from spendlake.sources.tables import API_RESPONSES, read_table

RESPONSE_COLUMNS = ["url", "status", "body", "fetched_at"]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_RESPONSES, RESPONSE_COLUMNS)


def _append_and_read(spark: SparkSession, df: DataFrame, collection: str, output: str | None) -> DataFrame:
    """Append documents to a collection folder (no key check) and read the
    collection back; ``output`` defaults to a new run folder."""
    path = f"{output or run_folder(spark, collection)}/{collection}"
    sinks.append_parquet(df, path)
    return spark.read.parquet(path)


def agency_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Agency documents of the counted agency pages, appended to ``orgaos``."""
    return _append_and_read(spark, pr.agency_load(responses(spark, data_dir)), "orgaos", output)


def unit_load(spark: SparkSession, data_dir: str, start: int = 0, output: str | None = None) -> DataFrame:
    """Unit documents from record offset ``start``, appended to ``uasgs``."""
    return _append_and_read(spark, pr.unit_load(responses(spark, data_dir), start), "uasgs", output)


def tender_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tender documents of all tender crawls, appended to ``licitacoes``."""
    return _append_and_read(spark, pr.tender_load(responses(spark, data_dir)), "licitacoes", output)


def run_tender_upsert(spark: SparkSession, tenders: DataFrame, table: str) -> DataFrame:
    """Upsert tender rows into the keyed Parquet table at ``table``.

    The merged table is written as a new version folder and the previous
    version is left in place, so a failed run never leaves a half-written
    table; the version with the highest number is current.
    """
    version = 0
    current = None
    versions = sorted(
        int(name.split("=")[1])
        for name in list_children(spark, table)
        if name.startswith("version=") and name.split("=")[1].isdigit()
    )
    if versions:
        version = versions[-1]
        current = spark.read.parquet(f"{table}/version={version}")
    first = current is None
    merged = pr.tender_upsert(tenders, keep_places=True) if first else pr.upsert_tenders(current, tenders)
    target = f"{table}/version={version + 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).drop("page_offset", "pos")


def tender_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """All landed tender records upserted into the keyed tender table at
    ``table`` (a new run folder by default), the most recently fetched
    version winning; returns the table."""
    table = table or f"{run_folder(spark, 'tender_upsert')}/tenders"
    return run_tender_upsert(spark, pr.tender_load(responses(spark, data_dir)), table)


def unit_tenders(spark: SparkSession, data_dir: str, unit_ids: Iterable[int] = (10020,)) -> DataFrame:
    """Tenders of the selected purchasing units found in the unit collection."""
    r = responses(spark, data_dir)
    return pr.unit_tenders(pr.unit_load(r, 0), pr.tender_load(r), unit_ids)


def unit_lookup(spark: SparkSession, data_dir: str, value: int = 10020) -> DataFrame:
    """Unit documents whose id equals ``value``."""
    return pr.unit_lookup(pr.unit_load(responses(spark, data_dir), 0), value)


def tenders_since(spark: SparkSession, data_dir: str, since: str = "2010-01-01") -> DataFrame:
    """Tenders published on or after ``since``."""
    return pr.tenders_since(pr.tender_load(responses(spark, data_dir)), since)


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every paginated crawl got and whether it finished."""
    return pr.crawl_progress(responses(spark, data_dir))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ranges each crawl is missing."""
    return pr.crawl_gaps(responses(spark, data_dir))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that could not be used, and whether a later fetch recovered."""
    return pr.failed_responses(responses(spark, data_dir))


def document_collections(r: DataFrame) -> DataFrame:
    """``collection, doc_key, doc`` for the agency, unit and tender documents."""

    def keyed(df: DataFrame, name: str) -> DataFrame:
        key = F.concat_ws("|", "crawl", F.col("page_offset").cast("string"), F.col("pos").cast("string"))
        return df.select(F.lit(name).alias("collection"), key.alias("doc_key"), "doc")

    return pr.combine_collections(
        keyed(pr.agency_load(r), "orgaos"),
        keyed(pr.unit_load(r, 0), "uasgs"),
        keyed(pr.tender_load(r), "licitacoes"),
    )


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths of the API documents per collection, with JSON types."""
    return pr.document_field_profile(document_collections(responses(spark, data_dir)))


def units_without_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing units with no tender in the tender collection."""
    r = responses(spark, data_dir)
    return pr.units_without_tenders(pr.unit_load(r, 0), pr.tender_load(r))


def orphan_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenders whose purchasing unit is not in the unit collection."""
    r = responses(spark, data_dir)
    return pr.orphan_tenders(pr.tender_upsert(pr.tender_load(r)), pr.unit_load(r, 0))


def tenders_by_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tenders per purchasing unit and publication month."""
    return pr.tenders_by_unit_month(pr.tender_upsert(pr.tender_load(responses(spark, data_dir))))


def agency_tender_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender counts by agency and status with subtotals and a grand total."""
    r = responses(spark, data_dir)
    return pr.agency_tender_rollup(pr.tender_upsert(pr.tender_load(r)), pr.unit_load(r, 0))


def tender_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenders whose status differs between landed copies."""
    return pr.tender_status_changes(pr.tender_load(responses(spark, data_dir)))


def tender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed version of each tender with the period in which it held."""
    return pr.tender_history(responses(spark, data_dir))


def agency_cards_and_tenders(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Card spending next to published tenders per agency and year."""
    r = responses(spark, data_dir)
    upserted = pr.tender_upsert(pr.tender_load(r))
    return pr.agency_cards_and_tenders(typed(spark, data_dir, transactions), upserted, pr.unit_load(r, 0), pr.agency_load(r))


def tender_agency_as_of(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Tenders with the name and parent agency that their agency had at publication."""
    r = responses(spark, data_dir)
    upserted = pr.tender_upsert(pr.tender_load(r))
    return pr.tender_agency_as_of(upserted, pr.unit_load(r, 0), typed(spark, data_dir, transactions))


def tender_search(spark: SparkSession, data_dir: str, text: str = "aquisição de material hospitalar") -> DataFrame:
    """Tenders that buy what ``text`` says, with their relevance."""
    return pr.tender_search(pr.tender_upsert(pr.tender_load(responses(spark, data_dir))), text)


# Reference SQL (DuckDB) for the procurement queries over ``api_responses``;
# an independent statement of the definitions, used to test the plans above.

_RECORDS_BY_RESOURCE = """CASE resource
    WHEN 'orgaos' THEN CASE WHEN json_type(body, '$._embedded.Orgaos') = 'ARRAY'
                            THEN json_extract(body, '$._embedded.Orgaos[*]') END
    WHEN 'uasgs' THEN CASE WHEN json_type(body, '$._embedded.uasgs') = 'ARRAY'
                           THEN json_extract(body, '$._embedded.uasgs[*]') END
    WHEN 'licitacoes' THEN CASE WHEN json_type(body, '$._embedded.licitacoes') = 'ARRAY'
                                THEN json_extract(body, '$._embedded.licitacoes[*]') END
  END"""

PARSED_RESPONSES_SQL = rf"""
SELECT url, status, fetched_at, resource, crawl, page_offset, total, records,
       coalesce(status = 200 AND records IS NOT NULL, false) AS successful
FROM (
  SELECT url, status, fetched_at, resource,
         regexp_replace(regexp_replace(regexp_replace(url, '&offset=[^&#]*', ''),
                        '\?offset=[^&#]*&', '?'), '\?offset=[^&#]*$', '') AS crawl,
         CASE WHEN regexp_full_match(regexp_extract(url, '[?&]offset=([^&#]*)', 1), '[0-9]+')
              THEN TRY_CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS BIGINT) END AS page_offset,
         CASE WHEN valid AND regexp_full_match(json_extract_string(body, '$.count'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.count') AS BIGINT) END AS total,
         CASE WHEN valid AND json_type(body) = 'OBJECT' THEN {_RECORDS_BY_RESOURCE} END AS records
  FROM (
    SELECT *, regexp_extract(url, '^[^?#]*/([^/?#]+?)(\.json)?(\?|#|$)', 1) AS resource,
           coalesce(json_valid(body), false) AS valid
    FROM api_responses
  )
)"""

COUNTED_PAGES_SQL = f"""
SELECT * FROM ({PARSED_RESPONSES_SQL}) WHERE successful
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1"""

DOCUMENTS_SQL = f"""
SELECT resource, crawl, page_offset, fetched_at, CAST(pos AS INTEGER) AS pos, CAST(records[pos + 1] AS VARCHAR) AS doc
FROM (SELECT *, unnest(range(len(records))) AS pos FROM ({COUNTED_PAGES_SQL}))"""


def _integer(doc: str, field: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS BIGINT) END"
    )


AGENCY_LOAD_SQL = f"""
SELECT crawl, page_offset, pos, {_integer("doc", "codigo")} AS codigo,
       json_extract_string(doc, '$.nome') AS nome, doc
FROM ({DOCUMENTS_SQL}) WHERE resource = 'orgaos'"""

UNIT_LOAD_SQL = f"""
SELECT crawl, page_offset, pos, {_integer("doc", "id")} AS id, json_extract_string(doc, '$.nome') AS nome,
       {_integer("doc", "id_orgao")} AS id_orgao, doc
FROM ({DOCUMENTS_SQL}) WHERE resource = 'uasgs'"""

TENDER_LOAD_SQL = f"""
SELECT crawl, page_offset, pos, fetched_at, {_integer("doc", "id")} AS id, {_integer("doc", "uasg")} AS uasg,
       json_extract_string(doc, '$.situacao_aviso') AS situacao_aviso,
       CASE WHEN regexp_full_match(substring(json_extract_string(doc, '$.data_publicacao'), 1, 10),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(substring(json_extract_string(doc, '$.data_publicacao'), 1, 10) AS DATE) END
         AS data_publicacao,
       doc
FROM ({DOCUMENTS_SQL}) WHERE resource = 'licitacoes'"""

TENDER_UPSERT_SQL = f"""
SELECT id, uasg, situacao_aviso, data_publicacao, fetched_at, crawl, doc
FROM ({TENDER_LOAD_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, crawl DESC, page_offset DESC, pos DESC) = 1"""

UNIT_TENDERS_SQL = f"""
SELECT * FROM ({TENDER_LOAD_SQL})
WHERE uasg IN (SELECT id FROM ({UNIT_LOAD_SQL}) WHERE id IN (10020))"""

UNIT_LOOKUP_SQL = f"SELECT * FROM ({UNIT_LOAD_SQL}) WHERE id = 10020"

TENDERS_SINCE_SQL = f"SELECT * FROM ({TENDER_LOAD_SQL}) WHERE data_publicacao >= DATE '2010-01-01'"

CRAWL_PROGRESS_SQL = f"""
SELECT crawl, min(resource) AS resource, min(page_offset) AS first_offset, CAST(count(*) AS BIGINT) AS pages,
       CAST(sum(len(records)) AS BIGINT) AS records, arg_min(total, page_offset) AS total,
       max(page_offset + len(records)) AS next_offset,
       coalesce(max(page_offset + len(records)) >= arg_min(total, page_offset)
                AND min(page_offset) + sum(len(records)) = max(page_offset + len(records)), false) AS complete
FROM ({COUNTED_PAGES_SQL}) GROUP BY crawl"""

CRAWL_GAPS_SQL = f"""
WITH pages AS (SELECT crawl, page_offset, total, page_offset + len(records) AS "end"
               FROM ({COUNTED_PAGES_SQL}) WHERE page_offset IS NOT NULL),
crawls AS (SELECT crawl, min(page_offset) AS first, max("end") AS next_offset,
                  arg_min(total, page_offset) AS total,
                  max(CASE WHEN "end" > page_offset THEN "end" END) AS covered_end
           FROM pages GROUP BY crawl),
inner_gaps AS (
  SELECT crawl, covered AS gap_start, page_offset AS gap_end FROM (
    SELECT p.crawl, p.page_offset,
           greatest(c.first, coalesce(max(p."end") OVER (PARTITION BY p.crawl ORDER BY p.page_offset, p."end"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), c.first)) AS covered
    FROM pages p JOIN crawls c USING (crawl) WHERE p."end" > p.page_offset)
  WHERE page_offset > covered)
SELECT * FROM inner_gaps
UNION ALL
SELECT crawl, greatest(first, coalesce(covered_end, first)),
       greatest(next_offset, coalesce(total, next_offset))
FROM crawls
WHERE greatest(next_offset, coalesce(total, next_offset)) > greatest(first, coalesce(covered_end, first))"""

FAILED_RESPONSES_SQL = f"""
WITH parsed AS ({PARSED_RESPONSES_SQL}),
last_success AS (SELECT url, max(fetched_at) AS last_success FROM parsed WHERE successful GROUP BY url)
SELECT p.url, p.fetched_at, p.status,
       CASE WHEN p.status IS NULL THEN 'transport_error' WHEN p.status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason,
       coalesce(l.last_success > p.fetched_at, false) AS recovered
FROM parsed p LEFT JOIN last_success l USING (url)
WHERE NOT p.successful"""

UNITS_WITHOUT_TENDERS_SQL = f"""
WITH units AS ({UNIT_LOAD_SQL}), tenders AS ({TENDER_LOAD_SQL})
SELECT id, arg_max(nome, (page_offset, pos, crawl)) AS nome FROM units
WHERE id IS NOT NULL AND id NOT IN (SELECT uasg FROM tenders WHERE uasg IS NOT NULL)
GROUP BY id"""

ORPHAN_TENDERS_SQL = f"""
SELECT id, uasg, data_publicacao FROM ({TENDER_UPSERT_SQL})
WHERE uasg IS NULL OR uasg NOT IN (SELECT id FROM ({UNIT_LOAD_SQL}) WHERE id IS NOT NULL)"""

TENDERS_BY_UNIT_MONTH_SQL = f"""
SELECT uasg, strftime(data_publicacao, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS tenders
FROM ({TENDER_UPSERT_SQL}) GROUP BY ALL"""

AGENCY_TENDER_ROLLUP_SQL = f"""
WITH agencies AS (SELECT id, arg_max(id_orgao, (page_offset, pos, crawl)) AS id_orgao
                  FROM ({UNIT_LOAD_SQL}) WHERE id IS NOT NULL GROUP BY id),
linked AS (SELECT a.id_orgao, t.situacao_aviso FROM ({TENDER_UPSERT_SQL}) t LEFT JOIN agencies a ON t.uasg = a.id)
SELECT CASE grouping(id_orgao, situacao_aviso) WHEN 0 THEN 'detail' WHEN 1 THEN 'agency' ELSE 'all' END AS level,
       id_orgao, situacao_aviso, CAST(count(*) AS BIGINT) AS tenders
FROM linked GROUP BY ROLLUP (id_orgao, situacao_aviso)"""

TENDER_STATUS_CHANGES_SQL = f"""
SELECT id, first_status, last_status, copies FROM (
  SELECT id, count(DISTINCT coalesce(situacao_aviso, chr(0) || 'null')) AS statuses,
         arg_min(situacao_aviso, (fetched_at, crawl, page_offset, pos)) AS first_status,
         arg_max(situacao_aviso, (fetched_at, crawl, page_offset, pos)) AS last_status,
         CAST(count(*) AS BIGINT) AS copies
  FROM ({TENDER_LOAD_SQL}) WHERE id IS NOT NULL GROUP BY id)
WHERE statuses >= 2"""


AGENCY_CARDS_AND_TENDERS_SQL = f"""
WITH owners AS (SELECT id, arg_max(id_orgao, (page_offset, pos, crawl)) AS id_orgao
                FROM ({UNIT_LOAD_SQL}) WHERE id IS NOT NULL GROUP BY id),
names AS (SELECT codigo, arg_max(nome, (page_offset, pos, crawl)) AS agency_name
          FROM ({AGENCY_LOAD_SQL}) WHERE codigo IS NOT NULL GROUP BY codigo),
both_sides AS (
  SELECT CAST(agency_code AS BIGINT) AS agency_code, statement_year AS year, 1 AS card, amount, 0 AS tender
  FROM ({TYPED_TRANSACTIONS_SQL})
  UNION ALL
  SELECT o.id_orgao, year(t.data_publicacao), 0, 0, 1 FROM ({TENDER_UPSERT_SQL}) t LEFT JOIN owners o ON t.uasg = o.id)
SELECT agency_code, CAST(year AS INTEGER) AS year, any_value(agency_name) AS agency_name,
       CAST(sum(card) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(tender) AS BIGINT) AS tenders
FROM both_sides LEFT JOIN names ON agency_code = codigo GROUP BY agency_code, year"""

TENDER_PAGES_COMPACTION_SQL = f"""
WITH pages AS (
  SELECT *, CAST(fetched_at AS DATE) AS day FROM ({PARSED_RESPONSES_SQL}) WHERE successful AND resource = 'licitacoes'
  QUALIFY row_number() OVER (PARTITION BY url, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC) = 1),
tenders AS (
  SELECT day, fetched_at, crawl, page_offset, pos, CAST(records[pos + 1] AS VARCHAR) AS doc
  FROM (SELECT *, unnest(range(len(records))) AS pos FROM pages))
SELECT day, {_integer("doc", "id")} AS id, {_integer("doc", "uasg")} AS uasg,
       json_extract_string(doc, '$.situacao_aviso') AS situacao_aviso,
       CASE WHEN regexp_full_match(substring(json_extract_string(doc, '$.data_publicacao'), 1, 10),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(substring(json_extract_string(doc, '$.data_publicacao'), 1, 10) AS DATE) END AS data_publicacao,
       fetched_at, crawl, doc
FROM tenders WHERE {_integer("doc", "id")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, {_integer("doc", "id")}
                           ORDER BY fetched_at DESC, crawl DESC, page_offset DESC, pos DESC) = 1"""

TENDER_AGENCY_AS_OF_SQL = f"""
WITH owners AS (SELECT id, arg_max(id_orgao, (page_offset, pos, crawl)) AS id_orgao
                FROM ({UNIT_LOAD_SQL}) WHERE id IS NOT NULL GROUP BY id),
used AS (SELECT CAST(agency_code AS BIGINT) AS agency_code, statement_year, statement_month,
                agency_name, parent_agency_code, parent_agency_name, count(*) AS n
         FROM ({TYPED_TRANSACTIONS_SQL}) GROUP BY ALL),
held AS (SELECT agency_code, statement_year, statement_month,
                arg_min((agency_name, parent_agency_code, parent_agency_name), (-n, agency_name, parent_agency_code, parent_agency_name)) AS names,
                statement_year * 100 + statement_month AS month
         FROM used GROUP BY ALL),
tenders AS (SELECT t.id, data_publicacao, id_orgao AS agency_code, year(data_publicacao) * 100 + month(data_publicacao) AS month
            FROM ({TENDER_UPSERT_SQL}) t LEFT JOIN owners o ON t.uasg = o.id)
SELECT t.id, t.data_publicacao, t.agency_code, h.statement_year, h.statement_month,
       h.names[1] AS agency_name, h.names[2] AS parent_agency_code, h.names[3] AS parent_agency_name
FROM tenders t ASOF LEFT JOIN held h ON t.agency_code = h.agency_code AND t.month >= h.month"""
