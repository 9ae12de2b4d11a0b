"""Shortlist, ranking and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import ranking, similar_texts, similarity
from jobsift.plans.rules import load_rules
from jobsift.sinks import files
from jobsift.sources.tables import read_table

EXPORT_COLUMNS = ["score", "title", "company", "location", "salary", "url"]
MARKDOWN_TITLE = "# Scored offers"
MARKDOWN_HEAD = ["| score | title | company | location | salary | url |",
                 "| --- | --- | --- | --- | --- | --- |"]


def _offers(spark, tables_dir):
    return read_table(spark, tables_dir, "job_offers")


def shortlist(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return ranking.scoring_candidates(_offers(spark, tables_dir), load_rules(spark, tables_dir),
                                      limit=limit)


def scoring_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscored, unskipped offers shortlisted for model scoring."""
    return shortlist(spark, tables_dir).select("rank", "url", "title", "topic_match", "city_rank")


def candidate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.candidate_count(_offers(spark, tables_dir), load_rules(spark, tables_dir))


def review_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.review_cards(shortlist(spark, tables_dir))


def top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_matches(_offers(spark, tables_dir), limit=10).select(
        "rank", "url", "score", "title", "company", "location", "salary")


def ranked_showcase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.ranked_showcase(_offers(spark, tables_dir))


def export_ranking_csv(spark: SparkSession, tables_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Write the ranked scored offers as one CSV file; return its data rows."""
    return write_ranking_csv(_offers(spark, tables_dir), out_path or files.output_path(spark, "ranking_csv"))


def write_ranking_csv(offers: DataFrame, out_path: str) -> DataFrame:
    rows = ranking.export_rows(offers).orderBy("rank").select(*EXPORT_COLUMNS)
    return files.write_single_csv(
        rows, out_path, schema="score int, title string, company string, location string, "
                           "salary string, url string")


def export_ranking_markdown(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Write the ranked scored offers as a Markdown table; return its table lines."""
    lines = ranking.markdown_lines(ranking.export_rows(_offers(spark, tables_dir)))
    head = [MARKDOWN_TITLE, ""] + MARKDOWN_HEAD
    header = spark.createDataFrame([(i - len(head), h) for i, h in enumerate(head, start=1)],
                                   "position int, line string")
    doc = header.unionByName(lines).orderBy("position").select("line")
    files.write_single_text(doc, out_path or files.output_path(spark, "ranking_markdown"))
    return lines.orderBy("position")


def near_duplicate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers with nearly the same description, such as one job posted on several sites, as groups,
    so that each job is scored and counted once."""
    offers = read_table(spark, tables_dir, "job_offers", ["url", "description"])
    groups = similar_texts.similar_groups(offers, "url", "description", percent=80)
    return groups.select(F.col("key").alias("url"), F.col("group").alias("group_url"), "group_size")


def cv_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every offer's text is to the CV, so that paid model calls can go to the likeliest first."""
    return similarity.cv_similarity(_offers(spark, tables_dir), read_table(spark, tables_dir, "cv_profile"))


# --- DuckDB statements ------------------------------------------------------

_SCORED = "SELECT *, matching_score.score AS score FROM job_offers WHERE matching_score.score IS NOT NULL"


def _dash(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN '-' ELSE {c} END"


TOP_MATCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, url) AS INTEGER) AS rank, url, score,
       title, company, location, salary
FROM ({_SCORED}) ORDER BY score DESC, url LIMIT 10"""

_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"
_CLEAN = f"trim(regexp_replace(description, '{_WS}+', ' ', 'g'))"

RANKED_SHOWCASE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, url) AS INTEGER) AS rank, url, score,
       CAST(least(greatest(round_even(score / 2.0, 0), 0), 5) AS INTEGER) AS stars,
       CAST(score AS VARCHAR) || '/10' AS score_text,
       {_dash('title')} AS title, {_dash('company')} AS company,
       {_dash('location')} AS location, {_dash('salary')} AS salary,
       CASE WHEN description IS NULL OR description = '' THEN '-'
            WHEN length({_CLEAN}) <= 160 THEN {_CLEAN}
            ELSE substr({_CLEAN}, 1, 159) || '…' END AS snippet
FROM ({_SCORED}) ORDER BY rank"""

EXPORT_RANKING_CSV_SQL = f"""
SELECT score, {_dash('title')} AS title, {_dash('company')} AS company,
       {_dash('location')} AS location, {_dash('salary')} AS salary, url
FROM ({_SCORED}) ORDER BY score DESC, url"""

EXPORT_RANKING_MARKDOWN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, url) AS INTEGER) AS position,
       '| ' || CAST(score AS VARCHAR) || ' | ' || replace({_dash('title')}, '|', ' ') || ' | '
       || replace({_dash('company')}, '|', ' ') || ' | ' || replace({_dash('location')}, '|', ' ')
       || ' | ' || replace({_dash('salary')}, '|', ' ') || ' | ' || url || ' |' AS line
FROM ({_SCORED}) ORDER BY position"""

_ELIGIBLE = r"""EXISTS (SELECT 1 FROM rule_words w
  WHERE w.list_name IN ('remote_words', 'hybrid_words', 'allowed_cities')
  AND contains(trim(regexp_replace(lower(coalesce(o.location, '')), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'))
               || ' ' || trim(regexp_replace(lower(coalesce(o.description, '')), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')),
               w.word))"""

CANDIDATE_COUNT_SQL = f"""
SELECT count(*) AS n FROM job_offers o
WHERE matching_score IS NULL AND NOT coalesce(skip_scoring, false) AND {_ELIGIBLE}"""

CV_SIMILARITY_SQL = r"""
WITH texts AS (
  SELECT 'cv' AS kind, profile_id::VARCHAR AS id, text FROM cv_profile
  UNION ALL
  SELECT 'offer', url, concat_ws(' ', title, array_to_string(stack, ' '), description) FROM job_offers),
counted AS (
  SELECT kind, id, lower(term) AS term, count(*) AS n
  FROM (SELECT kind, id, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS term FROM texts) GROUP BY ALL),
spread AS (SELECT term, count(*) AS d FROM counted WHERE kind = 'offer' GROUP BY term),
weights AS (
  SELECT kind, id, term, n * ln(((SELECT count(*) FROM job_offers) + 1) / (coalesce(d, 0) + 1)) AS w
  FROM counted LEFT JOIN spread USING (term)),
lengths AS (SELECT kind, id, sqrt(sum(w * w)) AS length FROM weights GROUP BY kind, id),
products AS (
  SELECT c.id AS profile_id, o.id AS url, sum(c.w * o.w) AS product
  FROM weights c JOIN weights o USING (term) WHERE c.kind = 'cv' AND o.kind = 'offer' GROUP BY ALL)
SELECT p.profile_id, j.url,
       coalesce(CASE WHEN c.length > 0 AND o.length > 0 THEN product / (c.length * o.length) END, 0) AS similarity
FROM cv_profile p CROSS JOIN job_offers j
LEFT JOIN products s ON s.profile_id = p.profile_id::VARCHAR AND s.url = j.url
LEFT JOIN lengths c ON c.kind = 'cv' AND c.id = p.profile_id::VARCHAR
LEFT JOIN lengths o ON o.kind = 'offer' AND o.id = j.url"""
