"""Market-analysis jobs over the stored offers.

Each job takes ``(spark, tables_dir)``, reads ``job_offers`` from that folder
and returns the report as a DataFrame.  All offers count, including those the
drop rules would reject.

The ``*_SQL`` constants state the same reports in DuckDB SQL over views named
after the tables; the test-suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import enrich, reports
from jobsift.sinks import files
from jobsift.sources.tables import read_table


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_offers")


def parse_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric salary range, midpoint, currency and unit of every offer."""
    return enrich.with_salary(_offers(spark, tables_dir)).select(
        "url", "salary_min", "salary_max", "salary_avg", "currency", "unit")


def normalize_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city label per offer from its free-text location."""
    return enrich.with_city(_offers(spark, tables_dir)).select("url", "city")


def work_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """remote / hybrid / onsite / unspecified per offer."""
    return enrich.with_work_mode(_offers(spark, tables_dir)).select("url", "mode")


def seniority_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """junior / mid / senior / unspecified per offer, from the title."""
    return enrich.with_level(_offers(spark, tables_dir)).select("url", "level")


def market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_totals(_offers(spark, tables_dir))


def work_mode_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.work_mode_split(_offers(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_companies(_offers(spark, tables_dir), k=10)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cities(_offers(spark, tables_dir), k=10)


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skills(_offers(spark, tables_dir), k=10)


def salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_by_city(_offers(spark, tables_dir), k=10)


def hourly_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cities pay the highest hourly rates."""
    return reports.hourly_by_city(_offers(spark, tables_dir), k=10)


def hourly_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_by_level(_offers(spark, tables_dir))


def salary_unit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_unit_share(_offers(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_histogram(_offers(spark, tables_dir), bins=20, below=1000.0)


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest salary midpoint per stack item, currency and unit."""
    return reports.salary_by_skill(_offers(spark, tables_dir))


def offers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per posting month and work mode."""
    return reports.offers_by_month(_offers(spark, tables_dir))


def top_skills_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skills_by_mode(_offers(spark, tables_dir), k=5)


def salary_by_level_and_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_by_level_and_mode(_offers(spark, tables_dir))


def market_summary_report(spark: SparkSession, tables_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Long-format market summary, written as one CSV file and returned as
    read back from that file."""
    return write_market_summary(_offers(spark, tables_dir), out_path or files.output_path(spark, "market_summary"))


def write_market_summary(offers: DataFrame, out_path: str) -> DataFrame:
    report = reports.summary_report(offers, k=10)
    report = report.orderBy(
        F.array_position(F.array(*[F.lit(s) for s in
                                    ("totals", "modes", "companies", "cities", "skills")]),
                         F.col("section")),
        "position")
    return files.write_single_csv(report, out_path, schema="section string, position int, label string, value string")


def skill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills scored offers miss most often in the CV."""
    return reports.skill_gaps(_offers(spark, tables_dir))


# --- DuckDB statements of the same reports ---------------------------------

# Whitespace as Python sees it, for DuckDB's RE2 engine.
_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"

OFFER_FACTS_SQL = rf"""
offer_salary AS (
  SELECT o.*, replace(salary, ' ', '') AS s_nospace,
         regexp_extract_all(replace(salary, ' ', ''), '([0-9]+(?:[.,][0-9]+)?)', 1) AS nums
  FROM job_offers o
),
offer_facts AS (
  SELECT url, company, stack, title, location, description,
    CASE WHEN salary IS NULL OR salary = '' OR len(nums) = 0 THEN NULL
         ELSE (CAST(replace(nums[1], ',', '.') AS DOUBLE)
               + CAST(replace(coalesce(nums[2], nums[1]), ',', '.') AS DOUBLE)) / 2 END AS salary_avg,
    CASE WHEN salary IS NULL OR salary = '' OR len(nums) = 0 THEN NULL
         ELSE CAST(replace(nums[1], ',', '.') AS DOUBLE) END AS salary_min,
    CASE WHEN salary IS NULL OR salary = '' OR len(nums) = 0 THEN NULL
         ELSE CAST(replace(coalesce(nums[2], nums[1]), ',', '.') AS DOUBLE) END AS salary_max,
    CASE WHEN salary IS NULL OR salary = '' THEN NULL
         WHEN contains(upper(s_nospace), 'PLN') THEN 'PLN'
         WHEN contains(upper(s_nospace), 'EUR') THEN 'EUR'
         WHEN contains(upper(s_nospace), 'USD') THEN 'USD'
         WHEN contains(upper(s_nospace), 'GBP') THEN 'GBP' END AS currency,
    CASE WHEN salary IS NULL OR salary = '' THEN NULL
         WHEN contains(upper(s_nospace), 'HOUR') THEN 'HOUR'
         WHEN contains(upper(s_nospace), 'MONTH') THEN 'MONTH'
         WHEN contains(upper(s_nospace), 'YEAR') THEN 'YEAR' END AS unit,
    CASE WHEN location IS NULL OR regexp_matches(location, '^{_WS}*$') THEN NULL
         WHEN contains(lower(location), 'remote') OR contains(lower(location), 'zdal') THEN 'Remote'
         ELSE list_filter(list_transform(string_split(location, ','),
                  lambda p: regexp_replace(p, '^{_WS}+|{_WS}+$', '', 'g')),
                  lambda p: p <> '')[-1] END AS city,
    CASE WHEN regexp_matches(lower(coalesce(location, '') || ' ' || coalesce(description, '')),
                             'remote|zdal|wfh|work from home') THEN 'remote'
         WHEN regexp_matches(lower(coalesce(location, '') || ' ' || coalesce(description, '')),
                             'hybrid|hybryd') THEN 'hybrid'
         WHEN regexp_matches(lower(coalesce(location, '') || ' ' || coalesce(description, '')),
                             'on-site|onsite|stacjonar|office') THEN 'onsite'
         ELSE 'unspecified' END AS mode,
    CASE WHEN regexp_matches(lower(coalesce(title, '')), 'intern|staż|staz|junior') THEN 'junior'
         WHEN regexp_matches(lower(coalesce(title, '')), 'mid|regular') THEN 'mid'
         WHEN regexp_matches(lower(coalesce(title, '')), 'senior|lead|principal|staff') THEN 'senior'
         ELSE 'unspecified' END AS level
  FROM offer_salary
),
stack_items AS (
  SELECT f.url, f.mode,
         regexp_replace(item, '^{_WS}+|{_WS}+$', '', 'g') AS skill
  FROM offer_facts f, unnest(f.stack) AS u(item)
  WHERE item IS NOT NULL AND regexp_replace(item, '^{_WS}+|{_WS}+$', '', 'g') <> ''
)
"""

PARSE_SALARY_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT url, salary_min, salary_max, salary_avg, currency, unit FROM offer_facts"""

NORMALIZE_CITY_SQL = f"WITH {OFFER_FACTS_SQL} SELECT url, city FROM offer_facts"

WORK_MODE_SQL = f"WITH {OFFER_FACTS_SQL} SELECT url, mode FROM offer_facts"

SENIORITY_LEVEL_SQL = f"WITH {OFFER_FACTS_SQL} SELECT url, level FROM offer_facts"

MARKET_TOTALS_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT count(*) AS offers, count(salary_avg) AS with_salary,
       count(*) FILTER (WHERE city = 'Remote') AS remote, avg(salary_avg) AS avg_salary
FROM offer_facts"""

WORK_MODE_SPLIT_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT mode, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM offer_facts GROUP BY mode"""

TOP_COMPANIES_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, company) AS INTEGER) AS rank, company, n
FROM (SELECT company, count(*) AS n FROM offer_facts
      WHERE company IS NOT NULL AND company <> '' GROUP BY company)
ORDER BY n DESC, company LIMIT 10"""

TOP_CITIES_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, city) AS INTEGER) AS rank, city, n
FROM (SELECT city, count(*) AS n FROM offer_facts WHERE city IS NOT NULL GROUP BY city)
ORDER BY n DESC, city LIMIT 10"""

TOP_SKILLS_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill, n
FROM (SELECT skill, count(*) AS n FROM stack_items GROUP BY skill)
ORDER BY n DESC, skill LIMIT 10"""

SALARY_BY_CITY_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, city) AS INTEGER) AS rank,
       city, avg_salary, n
FROM (SELECT city, avg(salary_avg) AS avg_salary, count(*) AS n FROM offer_facts
      WHERE salary_avg IS NOT NULL AND city IS NOT NULL AND city <> 'Remote' GROUP BY city)
ORDER BY avg_salary DESC, city LIMIT 10"""

HOURLY_BY_CITY_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, city) AS INTEGER) AS rank,
       city, avg_salary, n
FROM (SELECT city, avg(salary_avg) AS avg_salary, count(*) AS n FROM offer_facts
      WHERE salary_avg IS NOT NULL AND unit = 'HOUR' AND city IS NOT NULL AND city <> 'Remote'
      GROUP BY city)
ORDER BY avg_salary DESC, city LIMIT 10"""

HOURLY_BY_LEVEL_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT level, avg(salary_avg) AS avg_salary, count(*) AS n FROM offer_facts
WHERE salary_avg IS NOT NULL AND unit = 'HOUR' GROUP BY level
ORDER BY avg_salary DESC, level"""

SALARY_UNIT_SHARE_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT unit, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM offer_facts
WHERE salary_avg IS NOT NULL AND unit IS NOT NULL GROUP BY unit"""

SALARY_HISTOGRAM_SQL = f"""WITH {OFFER_FACTS_SQL},
vals AS (SELECT salary_avg AS v FROM offer_facts
         WHERE salary_avg IS NOT NULL AND salary_avg <> 0 AND salary_avg < 1000),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM vals HAVING count(*) > 0),
binned AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) AS bin
           FROM vals, b)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 20 AS lo,
       lo + g.bin * (hi - lo) / 20 AS hi,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS n
FROM b, range(1, 21) AS g(bin) ORDER BY bin"""

TOP_SKILLS_BY_MODE_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT mode, rank, skill, n FROM (
  SELECT mode, skill, n,
         CAST(row_number() OVER (PARTITION BY mode ORDER BY n DESC, skill) AS INTEGER) AS rank
  FROM (SELECT mode, skill, count(*) AS n FROM stack_items GROUP BY mode, skill))
WHERE rank <= 5"""

SALARY_BY_SKILL_SQL = f"""WITH {OFFER_FACTS_SQL},
items AS (
  SELECT DISTINCT f.url, regexp_replace(item, '^{_WS}+|{_WS}+$', '', 'g') AS skill,
         f.currency, f.unit, f.salary_avg
  FROM offer_facts f, unnest(f.stack) AS u(item)
  WHERE f.salary_avg IS NOT NULL AND f.unit IS NOT NULL AND f.currency IS NOT NULL
    AND item IS NOT NULL AND regexp_replace(item, '^{_WS}+|{_WS}+$', '', 'g') <> '')
SELECT skill, currency, unit, count(*) AS n, avg(salary_avg) AS avg_salary,
       min(salary_avg) AS min_salary, max(salary_avg) AS max_salary
FROM items GROUP BY skill, currency, unit"""

SALARY_BY_LEVEL_AND_MODE_SQL = f"""WITH {OFFER_FACTS_SQL}
SELECT level, mode, count(*) AS n, avg(salary_avg) AS avg_salary,
       min(salary_avg) AS min_salary, max(salary_avg) AS max_salary
FROM offer_facts WHERE salary_avg IS NOT NULL AND unit = 'MONTH' GROUP BY level, mode"""

MARKET_SUMMARY_REPORT_SQL = f"""WITH {OFFER_FACTS_SQL},
t AS (SELECT count(*) AS offers, count(salary_avg) AS with_salary,
             count(*) FILTER (WHERE city = 'Remote') AS remote, avg(salary_avg) AS a
      FROM offer_facts),
counts AS (
  SELECT 'modes' AS section, mode AS label, count(*) AS n FROM offer_facts GROUP BY mode
  UNION ALL SELECT 'companies', company, count(*) FROM offer_facts
            WHERE company IS NOT NULL AND company <> '' GROUP BY company
  UNION ALL SELECT 'cities', city, count(*) FROM offer_facts WHERE city IS NOT NULL GROUP BY city
  UNION ALL SELECT 'skills', skill, count(*) FROM stack_items GROUP BY skill),
ranked AS (SELECT section, label, n,
                  row_number() OVER (PARTITION BY section ORDER BY n DESC, label) AS position
           FROM counts)
SELECT 'totals' AS section, 1 AS position, 'offers' AS label, CAST(offers AS VARCHAR) AS value FROM t
UNION ALL SELECT 'totals', 2, 'with_salary', CAST(with_salary AS VARCHAR) FROM t
UNION ALL SELECT 'totals', 3, 'remote', CAST(remote AS VARCHAR) FROM t
UNION ALL SELECT 'totals', 4, 'avg_salary',
          CASE WHEN a IS NULL OR a = 0 THEN 'n/a'
               ELSE CAST(CAST(round_even(a, 2) AS DECIMAL(38, 2)) AS VARCHAR) END FROM t
UNION ALL SELECT section, CAST(position AS INTEGER), label, CAST(n AS VARCHAR) FROM ranked
          WHERE section = 'modes' OR position <= 10"""

OFFERS_BY_MONTH_SQL = r"""
SELECT CAST(date_trunc('month',
         CASE WHEN regexp_full_match(posted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(regexp_replace(posted_at, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) END) AS DATE) AS month,
       CASE WHEN regexp_matches(lower(coalesce(location, '') || ' ' || coalesce(description, '')),
                                'remote|zdal|wfh|work from home') THEN 'remote'
            WHEN regexp_matches(lower(coalesce(location, '') || ' ' || coalesce(description, '')),
                                'hybrid|hybryd') THEN 'hybrid'
            WHEN regexp_matches(lower(coalesce(location, '') || ' ' || coalesce(description, '')),
                                'on-site|onsite|stacjonar|office') THEN 'onsite'
            ELSE 'unspecified' END AS mode,
       count(*) AS n
FROM job_offers GROUP BY 1, 2"""
