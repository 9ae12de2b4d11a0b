"""Rule and flag jobs over the stored offers.

The keyword lists come from the ``rule_words`` table of the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators import enrich, rules
from jobsift.sources.tables import read_table


def load_rules(spark: SparkSession, tables_dir: str) -> rules.RuleSet:
    return rules.RuleSet.from_table(read_table(spark, tables_dir, "rule_words"))


def classify_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the keyword rules drop each offer, and the first firing reason."""
    offers = read_table(spark, tables_dir, "job_offers")
    return rules.classify(offers, load_rules(spark, tables_dir)).select("url", "drop", "reason")


def drop_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per drop reason (null = kept) and their share of all offers."""
    counts = classify_offers(spark, tables_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("reason", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def rule_word_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offers each word of the drop rules alone rejects, how well those match, and how often the
    word only hits inside other words."""
    return rules.word_effects(read_table(spark, tables_dir, "job_offers"), load_rules(spark, tables_dir))


def tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return rules.tag_keywords(offers, load_rules(spark, tables_dir))


def location_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return rules.location_eligible(offers, load_rules(spark, tables_dir)).select(
        "url", "title", "location")


def scoring_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return rules.with_priority(offers, load_rules(spark, tables_dir)).select(
        "url", "topic_match", "city_rank")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return enrich.with_timestamps(offers).select(
        "url", "posted_ts", "posted_epoch", "lastmod_ts", "lastmod_epoch")


def completeness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return enrich.with_completeness(offers).select("url", "n_fields", "extraction_score", "passed")


def suspicious_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return enrich.with_suspicious(offers).select("url", "suspicious")


def incomplete_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    return rules.incomplete_scored(offers, limit=20).select(
        "url", "title", "company", "location", "salary")


# --- DuckDB statements ------------------------------------------------------

_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"


def _norm(x: str) -> str:
    return f"trim(regexp_replace(lower(coalesce({x}, '')), '{_WS}+', ' ', 'g'))"


def _has(text: str, lists: str) -> str:
    return (f"EXISTS (SELECT 1 FROM rule_words w WHERE w.list_name IN ({lists}) "
            f"AND contains({text}, w.word))")


CLASSIFY_OFFERS_SQL = f"""
WITH n AS (
  SELECT url,
         CASE WHEN title IS NULL OR title = '' THEN {_norm('url')} ELSE {_norm('title')} END AS t,
         {_norm('description')} AS d, {_norm('company')} AS c0, {_norm('location')} AS l0
  FROM job_offers),
m AS (SELECT url, t, d, {_norm("t || ' ' || c0 || ' ' || l0 || ' ' || d")} AS c FROM n),
r AS (
  SELECT url, CASE
    WHEN {_has('t', "'level_senior'")} OR {_has('d', "'level_senior'")} THEN 'level_senior'
    WHEN {_has('c', "'blacklist'")} THEN 'blacklist'
    WHEN {_has('c', "'non_tech_role'")} THEN 'non_tech_role'
    WHEN {_has('c', "'industry_drop'")} THEN 'industry_drop'
    WHEN {_has('c', "'tech_drop'")} THEN 'tech_drop'
    WHEN NOT {_has('c', "'remote_words'")} AND {_has('c', "'hybrid_words', 'onsite_words'")}
         AND NOT {_has('c', "'allowed_cities'")} THEN 'location_outside_tricity'
  END AS reason FROM m)
SELECT url, reason IS NOT NULL AS drop, reason FROM r"""

DROP_REASON_BREAKDOWN_SQL = f"""
WITH c AS ({CLASSIFY_OFFERS_SQL})
SELECT reason, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY reason"""

TAG_KEYWORDS_SQL = f"""
WITH t AS (SELECT url, {_norm("coalesce(title, '') || ' ' || coalesce(company, '') || ' ' || "
                              "coalesce(location, '') || ' ' || coalesce(description, '')")} AS x
           FROM job_offers),
l AS (SELECT DISTINCT list_name FROM rule_words)
SELECT t.url, l.list_name,
       EXISTS (SELECT 1 FROM rule_words w WHERE w.list_name = l.list_name
               AND contains(t.x, w.word)) AS hit
FROM t, l"""

LOCATION_ELIGIBLE_SQL = f"""
SELECT url, title, location FROM job_offers
WHERE {_has(_norm('location') + " || ' ' || " + _norm('description'),
            "'remote_words', 'hybrid_words', 'allowed_cities'")}"""

SCORING_PRIORITY_SQL = f"""
SELECT url,
  {_has(_norm('title') + " || ' ' || " + _norm('description') + " || ' ' || "
        + _norm("array_to_string(stack, ' ')"), "'topic_words'")} AS topic_match,
  CAST(coalesce((SELECT min(w.position) FROM rule_words w WHERE w.list_name = 'city_rank'
                 AND contains({_norm('location')}, w.word)), 6) AS INTEGER) AS city_rank
FROM job_offers"""

COMPLETENESS_SCORE_SQL = """
WITH c AS (
  SELECT url, CAST((title IS NOT NULL AND title <> '') AS INTEGER)
            + CAST((company IS NOT NULL AND company <> '') AS INTEGER)
            + CAST((salary IS NOT NULL AND salary <> '') AS INTEGER)
            + CAST((location IS NOT NULL AND location <> '') AS INTEGER)
            + CAST((description IS NOT NULL AND description <> '') AS INTEGER)
            + CAST((stack IS NOT NULL AND len(stack) > 0) AS INTEGER) AS n_fields
  FROM job_offers)
SELECT url, n_fields, n_fields / 6.0 * 10 AS extraction_score, n_fields >= 3 AS passed FROM c"""

SUSPICIOUS_DESCRIPTIONS_SQL = f"""
WITH n AS (SELECT url, description, {_norm('description')} AS d, {_norm('location')} AS l,
                  {_norm('title')} AS t FROM job_offers)
SELECT url,
  (description IS NULL OR description = '' OR length(d) < 40 OR d = l OR d = t
   OR (length(regexp_replace(d, '[^\\p{{Nd}}]', '', 'g')) > length(regexp_replace(d, '[^\\p{{L}}]', '', 'g'))
       AND (regexp_matches(d, 'pln|eur|usd|gbp|chf|net/month|b2b') OR (l <> '' AND ends_with(d, l)))))
  AS suspicious
FROM n"""

INCOMPLETE_SCORED_SQL = """
SELECT url, title, company, location, salary FROM job_offers
WHERE matching_score.score IS NOT NULL AND (
  title IS NULL OR title = '' OR company IS NULL OR company = '' OR location IS NULL
  OR location = '' OR salary IS NULL OR salary = '' OR description IS NULL OR description = ''
  OR regexp_full_match(description, '[ \\t\\n\\x0B\\f\\r]{0,20}'))
ORDER BY url LIMIT 20"""

PARSE_TIMESTAMPS_SQL = r"""
WITH p AS (
  SELECT url, lastmod,
    CASE WHEN regexp_full_match(posted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(regexp_replace(posted_at, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) END AS posted_ts,
    CASE WHEN regexp_full_match(lastmod_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(regexp_replace(lastmod_raw, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) END AS raw_ts
  FROM job_offers)
SELECT url, posted_ts, coalesce(epoch_us(posted_ts), 0) AS posted_epoch,
       coalesce(lastmod, raw_ts) AS lastmod_ts, coalesce(epoch_us(coalesce(lastmod, raw_ts)), 0) AS lastmod_epoch
FROM p"""
