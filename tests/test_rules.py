"""Keyword rules and offer flags against DuckDB statements and hand-derived cases."""

import datetime as dt
import os

import pytest

from compare import assert_same
from jobsift import schemas
from jobsift.functions import text
from jobsift.operators import enrich, rules
from jobsift.plans import rules as jobs

CASES = [
    ("classify_offers", jobs.CLASSIFY_OFFERS_SQL, False),
    ("drop_reason_breakdown", jobs.DROP_REASON_BREAKDOWN_SQL, False),
    ("tag_keywords", jobs.TAG_KEYWORDS_SQL, False),
    ("location_eligible", jobs.LOCATION_ELIGIBLE_SQL, False),
    ("scoring_priority", jobs.SCORING_PRIORITY_SQL, False),
    ("parse_timestamps", jobs.PARSE_TIMESTAMPS_SQL, False),
    ("completeness_score", jobs.COMPLETENESS_SCORE_SQL, False),
    ("suspicious_descriptions", jobs.SUSPICIOUS_DESCRIPTIONS_SQL, False),
    ("incomplete_scored", jobs.INCOMPLETE_SCORED_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, ordered, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, d), sql, d, ordered)


@pytest.fixture(scope="module")
def ruleset(spark, sf_small):
    return jobs.load_rules(spark, sf_small)


def _offers(spark, rows):
    base = {c: None for c in schemas.OFFER_COLUMNS}
    base["fetched_at"] = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.OFFERS)


# title, location, drop reason, eligible, city rank
RULE_CASES = [
    ("Senior Java Developer", "Remote", "level_senior", True, 6),
    ("Junior Team Lead", "Sopot", "level_senior", True, 2),
    ("Kasjer", "Tczew", "blacklist", True, 3),
    ("Build Engineer", "Gdansk", "non_tech_role", True, 0),
    ("Salesforce Developer", None, "non_tech_role", False, 6),
    ("Community Support", "Praca zdalna", "industry_drop", True, 6),
    ("Mid JavaScript Developer", "Kraków", "tech_drop", False, 6),
    ("Tester Basic", "Sopot", "tech_drop", True, 2),
    ("Tester Basic", None, None, False, 6),
    ("Python Developer", "Hybrid, Warszawa", "location_outside_tricity", True, 6),
    ("Python Developer", "Warszawa", None, False, 6),
    ("Python Developer", "Office, Starogard Gdański", None, True, 1),
    ("Internal Tools Developer", "Długa 1, Gdańsk, pomorskie", None, True, 1),
]


def test_rule_golden_cases(spark, ruleset):
    df = _offers(spark, [{"url": f"https://x.example/{i}", "title": t, "location": loc}
                         for i, (t, loc, *_ ) in enumerate(RULE_CASES)])
    out = rules.with_priority(rules.classify(df, ruleset), ruleset)
    out = rules.with_eligible(out, ruleset)
    got = {r.url: r for r in out.collect()}
    for i, (_, _, reason, elig, rank) in enumerate(RULE_CASES):
        r = got[f"https://x.example/{i}"]
        assert (r.reason, r.drop, r.eligible, r.city_rank) == (reason, reason is not None, elig, rank), (i, r)


def test_keyword_spans_fields_and_url_stands_in(spark, ruleset):
    df = _offers(spark, [
        {"url": "u1", "title": "Human", "company": "Resources Ltd"},
        {"url": "https://x.example/kasjer-1", "title": ""},
        {"url": "u3", "title": "  SENIOR   dev ", "company": "Lidl"},
    ])
    got = {r.url: r.reason for r in rules.classify(df, ruleset).collect()}
    assert got == {"u1": "non_tech_role", "https://x.example/kasjer-1": "blacklist",
                   "u3": "level_senior"}


def test_timestamps_lenient(spark):
    vals = ["2026-05-01", "2026-05-01T10:20", "2026-05-01 10:20:30.1234567+01:00",
            "2026-05-01T10:20:30Z", "01.05.2026", "20260501", "2026-W18-5", "soon", "", None]
    df = _offers(spark, [{"url": str(i), "posted_at": v} for i, v in enumerate(vals)])
    got = {r.url: r for r in enrich.with_timestamps(df).collect()}
    utc = dt.timezone.utc
    assert got["0"].posted_ts.replace(tzinfo=utc) == dt.datetime(2026, 5, 1, tzinfo=utc)
    assert got["1"].posted_ts.replace(tzinfo=utc) == dt.datetime(2026, 5, 1, 10, 20, tzinfo=utc)
    assert got["2"].posted_epoch == int(dt.datetime(2026, 5, 1, 9, 20, 30, 123456,
                                                    tzinfo=utc).timestamp() * 1_000_000)
    assert got["3"].posted_epoch == int(dt.datetime(2026, 5, 1, 10, 20, 30,
                                                    tzinfo=utc).timestamp()) * 1_000_000
    for i in range(4, 10):
        assert got[str(i)].posted_ts is None and got[str(i)].posted_epoch == 0


def test_incomplete_and_blank_descriptions(spark):
    score = {"score": 5, "justification": "", "missing_skills": [], "model": "m",
             "scored_at": dt.datetime(2026, 1, 1)}
    full = {"title": "t", "company": "c", "location": "l", "salary": "s"}
    df = _offers(spark, [
        {"url": "a", **full, "description": " " * 20, "matching_score": score},
        {"url": "b", **full, "description": " " * 21, "matching_score": score},
        {"url": "c", **full, "description": None, "matching_score": score},
        {"url": "d", **full, "description": None},
    ])
    assert [r.url for r in rules.incomplete_scored(df).collect()] == ["a", "c"]


def test_rules_stay_in_generated_code(spark, sf_small):
    plan = jobs.classify_offers(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Join" not in plan


def test_label_groups_follow_the_rule_table(spark, ruleset):
    assert ruleset.mode_groups() == enrich.labels.MODE_GROUPS
    assert ruleset.level_groups() == enrich.labels.LEVEL_GROUPS
    # a made-up rule table that renames the remote stems and drops the mid list
    table = spark.createDataFrame(
        [("mode_remote", None, 0, "telework"), ("level_junior_stems", None, 0, "trainee")],
        schemas.RULE_WORDS)
    custom = rules.RuleSet.from_table(table)
    df = _offers(spark, [{"url": "u", "title": "Trainee analyst", "location": "Telework"}])
    got = enrich.with_level(enrich.with_work_mode(df, custom.mode_groups()),
                            custom.level_groups()).first()
    assert (got.mode, got.level) == ("remote", "junior")
    assert dict(custom.level_groups())["mid"] == ["mid", "regular"]


def test_white_space_is_stripped_without_searching_the_text(spark):
    rows = spark.createDataFrame([(" \x1c a  \n b  c\td e　\n",), (None,)], "t string")
    stripped = rows.select(text.strip("t"), text.collapse("t")).collect()
    assert [tuple(r) for r in stripped] == [("a  \n b  c\td e", "a b c d e"), (None, None)]
    assert "regexp" not in str(text.strip("t"))
