"""Market reports: each job against its DuckDB statement, plus hand-derived cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from jobsift.operators import enrich, reports
from jobsift.plans import market
from jobsift import schemas

CASES = [
    ("parse_salary", market.PARSE_SALARY_SQL, False),
    ("normalize_city", market.NORMALIZE_CITY_SQL, False),
    ("work_mode", market.WORK_MODE_SQL, False),
    ("seniority_level", market.SENIORITY_LEVEL_SQL, False),
    ("market_totals", market.MARKET_TOTALS_SQL, False),
    ("work_mode_split", market.WORK_MODE_SPLIT_SQL, False),
    ("top_companies", market.TOP_COMPANIES_SQL, True),
    ("top_cities", market.TOP_CITIES_SQL, True),
    ("top_skills", market.TOP_SKILLS_SQL, True),
    ("salary_by_city", market.SALARY_BY_CITY_SQL, True),
    ("hourly_by_city", market.HOURLY_BY_CITY_SQL, True),
    ("hourly_by_level", market.HOURLY_BY_LEVEL_SQL, True),
    ("salary_unit_share", market.SALARY_UNIT_SHARE_SQL, False),
    ("salary_histogram", market.SALARY_HISTOGRAM_SQL, True),
    ("top_skills_by_mode", market.TOP_SKILLS_BY_MODE_SQL, False),
    ("salary_by_level_and_mode", market.SALARY_BY_LEVEL_AND_MODE_SQL, False),
    ("salary_by_skill", market.SALARY_BY_SKILL_SQL, False),
    ("offers_by_month", market.OFFERS_BY_MONTH_SQL, False),
    ("market_summary_report", market.MARKET_SUMMARY_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, sql, ordered):
    assert_same(getattr(market, name)(spark, sf_mid), sql, sf_mid, ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, name, sql, ordered):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(getattr(market, name)(spark, odd), sql, odd, ordered)


def _offers(spark, rows):
    base = {c: None for c in schemas.OFFER_COLUMNS}
    base["fetched_at"] = dt.datetime(2026, 1, 1)
    data = [{**base, **r} for r in rows]
    return spark.createDataFrame(data, schemas.OFFERS)


SALARY_CASES = [
    ("10 000 - 15 000 PLN/month", 10000.0, 15000.0, 12500.0, "PLN", "MONTH"),
    ("45,5 eur/hour", 45.5, 45.5, 45.5, "EUR", "HOUR"),
    ("None-200 PLN/HOUR", 200.0, 200.0, 200.0, "PLN", "HOUR"),
    ("150 PLN/hour B2B", 150.0, 2.0, 76.0, "PLN", "HOUR"),
    ("60,000-80,000 USD/YEAR", 60.0, 80.0, 70.0, "USD", "YEAR"),
    ("10 000 zł/h", 10.0, 0.0, 5.0, None, None),
    ("GBP/MONTH", None, None, None, "GBP", "MONTH"),
    (None, None, None, None, None, None),
    ("", None, None, None, None, None),
]


def test_salary_golden(spark):
    df = _offers(spark, [{"url": f"u{i}", "salary": c[0]} for i, c in enumerate(SALARY_CASES)])
    got = {r.url: r for r in enrich.with_salary(df).collect()}
    for i, (_, mn, mx, avg, cur, unit) in enumerate(SALARY_CASES):
        r = got[f"u{i}"]
        assert (r.salary_min, r.salary_max, r.salary_avg, r.currency, r.unit) == (mn, mx, avg, cur, unit)


LABEL_CASES = [
    # title, location, city, mode, level
    ("Senior Java Developer", "Remote", "Remote", "remote", "senior"),
    ("Junior Team Lead", "Sopot", "Sopot", "unspecified", "junior"),
    ("Mid/Senior", "Hybrid, Warszawa", "Warszawa", "hybrid", "mid"),
    ("Python Developer", "Office, Starogard Gdański", "Starogard Gdański", "onsite", "unspecified"),
    ("Internal Tools Developer", "Długa 1, Gdańsk, pomorskie", "pomorskie", "unspecified", "junior"),
    ("X", "Katowice, ", "Katowice", "unspecified", "unspecified"),
    ("X", "Praca zdalna", "Remote", "remote", "unspecified"),
    ("X", "   ", None, "unspecified", "unspecified"),
    (None, None, None, "unspecified", "unspecified"),
    ("X", ",, ,", None, "unspecified", "unspecified"),
]


def test_labels_golden(spark):
    df = _offers(spark, [{"url": f"u{i}", "title": c[0], "location": c[1]}
                         for i, c in enumerate(LABEL_CASES)])
    out = enrich.with_level(enrich.with_work_mode(enrich.with_city(df)))
    got = {r.url: r for r in out.collect()}
    for i, (_, _, city, mode, level) in enumerate(LABEL_CASES):
        r = got[f"u{i}"]
        assert (r.city, r.mode, r.level) == (city, mode, level), (i, r)


def test_histogram_single_value_and_empty(spark):
    one = _offers(spark, [{"url": "a", "salary": "100 PLN/h"}, {"url": "b", "salary": "100"},
                          {"url": "c", "salary": "5000"}])
    rows = reports.salary_histogram(one).collect()
    assert len(rows) == 20
    assert rows[0].lo == 99.5 and rows[-1].hi == pytest.approx(100.5)
    assert sum(r.n for r in rows) == 2
    none = _offers(spark, [{"url": "a", "salary": "5000"}, {"url": "b", "salary": "0"}])
    assert reports.salary_histogram(none).count() == 0


def test_histogram_max_in_last_bin(spark):
    df = _offers(spark, [{"url": str(v), "salary": str(v)} for v in (10, 20, 30, 110)])
    rows = reports.salary_histogram(df).collect()
    assert rows[-1].n == 1 and rows[0].n == 1
    assert sum(r.n for r in rows) == 4


def test_top_companies_ties_and_blanks(spark):
    df = _offers(spark, [{"url": "1", "company": "b"}, {"url": "2", "company": "a"},
                         {"url": "3", "company": ""}, {"url": "4", "company": None},
                         {"url": "5", "company": "B"}, {"url": "6", "company": "b"}])
    rows = [tuple(r) for r in reports.top_companies(df).collect()]
    assert rows == [(1, "b", 2), (2, "B", 1), (3, "a", 1)]


def test_summary_report_na_average(spark):
    df = _offers(spark, [{"url": "1", "company": "x"}])
    got = {(r.section, r.position): r.value for r in reports.summary_report(df).collect()}
    assert got[("totals", 4)] == "n/a"
    assert got[("totals", 1)] == "1"
    assert got[("companies", 1)] == "1"


def test_market_facts_is_one_projection(spark, sf_small):
    df = market.market_totals(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.collect()[0].offers == spark.read.parquet(f"{sf_small}/job_offers.parquet").count()


def test_partition_count_does_not_change_results(spark, sf_mid):
    base = sorted(tuple(r) for r in market.top_skills_by_mode(spark, sf_mid).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = sorted(tuple(r) for r in market.top_skills_by_mode(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again


def test_city_keeps_case(spark):
    df = _offers(spark, [{"url": "1", "location": "GDAŃSK"}, {"url": "2", "location": "Gdańsk"}])
    got = sorted(r.city for r in enrich.with_city(df).select("city").collect())
    assert got == ["GDAŃSK", "Gdańsk"]
    assert F is not None


def test_salary_by_skill_counts_an_item_once_per_offer(spark):
    from jobsift.operators import reports

    df = _offers(spark, [
        {"url": "a", "salary": "100 - 200 PLN/hour", "stack": ["Python", " Python", "SQL", " "]},
        {"url": "b", "salary": "300 PLN/hour", "stack": ["Python"]},
        {"url": "c", "salary": "10 000 EUR/month", "stack": ["Python"]},
        {"url": "d", "salary": None, "stack": ["Python"]},
        {"url": "e", "salary": "50 PLN", "stack": ["Python"]},
    ])
    got = {(r.skill, r.currency, r.unit): (r.n, r.avg_salary, r.min_salary, r.max_salary)
           for r in reports.salary_by_skill(df).collect()}
    assert got == {("Python", "PLN", "HOUR"): (2, 225.0, 150.0, 300.0),
                   ("SQL", "PLN", "HOUR"): (1, 150.0, 150.0, 150.0),
                   ("Python", "EUR", "MONTH"): (1, 10000.0, 10000.0, 10000.0)}
