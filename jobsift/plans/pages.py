"""Page jobs: routing, archive, offline fetch and extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import text
from jobsift.operators import extract
from jobsift.operators import queue as q
from jobsift.plans.queue import BATCH_SIZE, NOW
from jobsift.sinks import files
from jobsift.sources.tables import read_table


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "job_pages")


def usable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.latest_pages(_pages(spark, tables_dir))


def candidates(spark: SparkSession, tables_dir: str, *parts: str, known_site: bool | None = None) -> DataFrame:
    """The candidate fields of every URL's latest usable page (already
    spread over the shuffle partitions by the per-URL aggregation): those of
    ``parts`` (:data:`jobsift.operators.extract.PARTS`), or all.  With
    ``known_site`` only pages on the known site layouts, or only others, are
    read and parsed."""
    pages = _pages(spark, tables_dir)
    if known_site is not None:
        pages = pages.where((extract.route("url") != extract.GENERIC) == F.lit(known_site))
    return extract.dom_pass(extract.latest_pages(pages), spread_input=False, parts=parts or extract.PARTS)


def route_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site extractor of every fetched URL, from its host name."""
    return extract.route_pages(_pages(spark, tables_dir))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable HTML per URL under ``md5(url).html``, written as a table."""
    archive = usable_pages(spark, tables_dir).select(
        "url", F.concat(F.md5(F.encode("url", "UTF-8")), F.lit(".html")).alias("file_name"),
        "fetched_at", "html")
    return files.snapshot(archive, "page_archive")


def fetch_batch_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived HTML for the next harvest batch; no usable page gives nulls."""
    batch, _ = q.claim(read_table(spark, tables_dir, "job_queue"), BATCH_SIZE, NOW)
    # The batch holds at most BATCH_SIZE URLs, so its list is broadcast to
    # filter the page scan before the per-URL aggregation.
    pages = extract.rows_for_urls(_pages(spark, tables_dir), batch, BATCH_SIZE)
    return batch.select("url").join(extract.latest_pages(pages), "url", "left")


def _clean(c):
    """Stripped text, or null when empty."""
    s = text.strip(c)
    return F.when(s != "", s)


def extract_open_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = candidates(spark, tables_dir, "og")
    return c.select("url", _clean("og_title").alias("og_title"),
                    _clean("og_description").alias("og_description"))


def extract_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates(spark, tables_dir, "sections").select("url", "sections")


def extract_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = candidates(spark, tables_dir, "gen", known_site=False)
    return c.select("url", F.col("gen_title").alias("title"),
                    F.col("gen_description").alias("description"))


def extract_site_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selector-based fields of pages on the two known site layouts."""
    c = candidates(spark, tables_dir, "dom", known_site=True)
    return c.select("url", "source", *[F.col(f"dom_{f}").alias(f) for f in
                                       ("title", "company", "salary", "location", "description",
                                        "stack")])


def extract_json_ld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JobPosting fields flattened from each page's JSON-LD."""
    c = candidates(spark, tables_dir, "ld")
    return c.select("url", *[F.col(f"ld_{f}").alias(f) for f in
                             ("title", "company", "location", "salary", "description",
                              "posted_at")])


def extract_page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field aliases found in each page's embedded application state."""
    c = candidates(spark, tables_dir, "state")
    return c.select("url", *[F.col(f"state_{f}").alias(f) for f in
                             ("title", "company", "salary", "location", "description",
                              "stack")])


def resolve_offer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer fields chosen by precedence, with the completeness score and gate."""
    return extract.resolve(candidates(spark, tables_dir))


def offer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer fields of every fetch of every URL, to see what a site change broke."""
    return extract.offer_history(_pages(spark, tables_dir))


# --- DuckDB statements ------------------------------------------------------

_LATEST = """(SELECT url, arg_max(html, struct_pack(fetched_at, html)) AS html,
                     max(fetched_at) AS fetched_at
              FROM job_pages WHERE html IS NOT NULL AND html <> '' GROUP BY url)"""

ROUTE_PAGES_SQL = """
WITH u AS (SELECT DISTINCT url FROM job_pages),
a AS (SELECT url, regexp_extract(url, '://([^/?#]*)', 1) AS host FROM u)
SELECT url, host, CASE WHEN contains(host, 'justjoin') THEN 'justjoin'
                       WHEN contains(host, 'rocketjobs') THEN 'rocketjobs'
                       ELSE 'unknown' END AS source
FROM a"""

PAGE_ARCHIVE_SQL = f"""
SELECT url, md5(url) || '.html' AS file_name, fetched_at, html FROM {_LATEST}"""

FETCH_BATCH_OFFLINE_SQL = f"""
WITH b AS (SELECT url FROM job_queue WHERE status = 'pending'
           ORDER BY added_at ASC NULLS LAST, url LIMIT 1000)
SELECT b.url, p.html, p.fetched_at FROM b LEFT JOIN {_LATEST} p ON b.url = p.url"""
