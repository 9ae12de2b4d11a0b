"""Shortlist, ranking, exports and model scoring."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from jobsift import schemas
from jobsift.operators import ranking, scoring
from jobsift.plans import ranking as rjobs
from jobsift.plans import scoring as sjobs

CASES = [
    ("top_matches", rjobs.TOP_MATCHES_SQL, True),
    ("ranked_showcase", rjobs.RANKED_SHOWCASE_SQL, True),
    ("export_ranking_csv", rjobs.EXPORT_RANKING_CSV_SQL, True),
    ("export_ranking_markdown", rjobs.EXPORT_RANKING_MARKDOWN_SQL, True),
    ("candidate_count", rjobs.CANDIDATE_COUNT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, ordered, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(rjobs, name)(spark, d), sql, d, ordered)


def _offers(spark, rows):
    base = {c: None for c in schemas.OFFER_COLUMNS}
    base["fetched_at"] = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.OFFERS)


def _score(n):
    return {"score": n, "justification": "", "missing_skills": [], "model": "m",
            "scored_at": dt.datetime(2026, 1, 1)}


def test_stars_scale(spark):
    df = _offers(spark, [{"url": f"u{n:02d}", "matching_score": _score(n)} for n in range(1, 11)])
    got = {r.score: r.stars for r in ranking.ranked_showcase(df).collect()}
    assert [got[n] for n in range(1, 11)] == [0, 1, 2, 2, 2, 3, 4, 4, 4, 5]


def test_global_rank_many_partitions(spark):
    rows = [{"url": f"u{i:04d}", "matching_score": _score(i % 7)} for i in range(500)]
    df = _offers(spark, rows).repartition(9)
    ranked = ranking.ranked_showcase(df).collect()
    assert [r.rank for r in ranked] == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (-r["matching_score"]["score"], r["url"]))
    assert [r.url for r in ranked] == [r["url"] for r in expected]


def test_snippet_cut(spark):
    long = "word  " * 60
    df = _offers(spark, [{"url": "a", "description": long, "matching_score": _score(5)},
                         {"url": "b", "description": "  ", "matching_score": _score(5)},
                         {"url": "c", "description": "", "matching_score": _score(5)}])
    got = {r.url: r.snippet for r in ranking.ranked_showcase(df).collect()}
    assert len(got["a"]) == 160 and got["a"].endswith("…") and "  " not in got["a"]
    assert got["b"] == "" and got["c"] == "-"


def test_shortlist_pool_cut_can_empty_it(spark, sf_small):
    rules_set = rjobs.load_rules(spark, sf_small)
    newer = [{"url": f"n{i:02d}", "title": "Dev", "location": "Warszawa",
              "posted_at": "2026-12-01"} for i in range(50)]
    older = [{"url": "old", "title": "Dev", "location": "Gdańsk", "posted_at": "2026-01-01"}]
    df = _offers(spark, newer + older)
    assert ranking.scoring_candidates(df, rules_set, limit=1).count() == 0
    assert ranking.candidate_count(df, rules_set).collect()[0].n == 1
    assert ranking.scoring_candidates(df, rules_set, limit=1, pool=0).collect()[0].url == "old"


# Replies made up for the test.
REPLY_CASES = [
    ('{"score": 8, "missing_skills": ["SQL"]}', 8),
    ('Result: {"score": "6"} Thanks.', 6),
    ('{"score": 7.9}', 7),
    ('{"score": 14}', 14),
    ('{"justification": "x"}', 0),
    ("{}", None),
    ("no json here", None),
    ('{"score": "8/10"}', None),
    ('{"score": null}', None),
    ('{"score": 5} and then {"x": 1}', None),
    ('[{"score": 5}]', 5),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("reply,score", REPLY_CASES)
def test_parse_reply_cases(reply, score):
    parsed = scoring.parse_reply(reply)
    assert (parsed["score"] if parsed else None) == score


def test_parse_replies_in_spark(spark):
    rows = [(f"u{i}", r, None, dt.datetime(2026, 1, 1)) for i, (r, _) in enumerate(REPLY_CASES)]
    df = spark.createDataFrame(rows, schemas.REPLIES)
    got = {r.url: r.score for r in scoring.parse_replies(df, "m", dt.datetime(2027, 1, 1)).collect()}
    want = {f"u{i}": s for i, (_, s) in enumerate(REPLY_CASES) if s is not None}
    assert got == want


def test_apply_model_replies_latest_wins(spark, tmp_path):
    offers = _offers(spark, [{"url": "a"}, {"url": "b", "matching_score": _score(3)}])
    replies = spark.createDataFrame([
        ("a", '{"score": 4}', None, dt.datetime(2026, 1, 1)),
        ("a", '{"score": 9}', None, dt.datetime(2026, 1, 2)),
        ("a", "junk", None, dt.datetime(2026, 1, 3)),
        ("zzz", '{"score": 1}', None, dt.datetime(2026, 1, 3)),
    ], schemas.REPLIES)
    parsed = scoring.parse_replies(replies, "m", dt.datetime(2027, 1, 1))
    merged = {r.url: r.matching_score for r in
              scoring.merge_scores(offers, scoring.latest_scores(parsed)).collect()}
    assert merged["a"].score == 9 and merged["b"].score == 3 and set(merged) == {"a", "b"}


def test_apply_skips_tie_true_wins(spark):
    offers = _offers(spark, [{"url": "a"}, {"url": "b"}, {"url": "c", "skip_scoring": True,
                                                          "skip_reason": "x"}])
    t = dt.datetime(2026, 1, 1)
    decisions = spark.createDataFrame([("a", False, t), ("a", True, t), ("b", True, t),
                                       ("b", None, t + dt.timedelta(1)), ("c", False, t)],
                                      schemas.DECISIONS)
    got = {r.url: (r.skip_scoring, r.skip_reason)
           for r in scoring.apply_skips(offers, decisions).collect()}
    assert got == {"a": (True, "user_skip"), "b": (None, None), "c": (True, "x")}


def test_invalidate_scores_idempotent(spark):
    df = _offers(spark, [
        {"url": "a", "title": "t", "description": " " * 20, "matching_score": _score(5)},
        {"url": "b", "title": "t", "description": " " * 21, "matching_score": _score(5)},
        {"url": "c", "title": "", "description": "x", "matching_score": _score(5)},
        {"url": "d", "title": None, "description": None, "matching_score": _score(5)},
    ])
    once = scoring.invalidate_scores(df)
    twice = scoring.invalidate_scores(once)
    got = {r.url: r.matching_score is not None for r in twice.collect()}
    assert got == {"a": False, "b": True, "c": False, "d": True}
    strict = {r.url: r.matching_score is not None
              for r in scoring.invalidate_scores(df, null_is_missing=True).collect()}
    assert strict["d"] is False


def test_csv_export_round_trip(spark, sf_mid, tmp_path):
    out = str(tmp_path / "csv")
    rows = rjobs.export_ranking_csv(spark, sf_mid, out_path=out).collect()
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    import csv
    with open(files[0], newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["score", "title", "company", "location", "salary", "url"]
    assert [[str(r.score), r.title, r.company, r.location, r.salary, r.url] for r in rows] == lines[1:]
    want = duck(rjobs.EXPORT_RANKING_CSV_SQL, sf_mid)
    assert len(want) == len(rows)


def test_markdown_file(spark, sf_mid, tmp_path):
    out = str(tmp_path / "md")
    lines = rjobs.export_ranking_markdown(spark, sf_mid, out_path=out).collect()
    text = open(glob.glob(os.path.join(out, "*.txt"))[0], encoding="utf-8").read().splitlines()
    assert text[:4] == [rjobs.MARKDOWN_TITLE, ""] + rjobs.MARKDOWN_HEAD
    assert text[4:] == [r.line for r in lines]


def test_prompts_hold_cv_and_offer(spark, sf_mid):
    cv = spark.read.parquet(f"{sf_mid}/cv_profile.parquet").collect()[0].text
    prompts = sjobs.build_prompts(spark, sf_mid).collect()
    cands = {r.url for r in rjobs.scoring_candidates(spark, sf_mid).collect()}
    assert {p.url for p in prompts} == cands
    assert all(cv in p.prompt and "JSON" in p.prompt for p in prompts)


def test_model_call_records_failures(spark):
    prompts = spark.createDataFrame([("a", "p1"), ("b", "boom")], "url string, prompt string")

    def factory():
        def model(prompt):
            if prompt == "boom":
                raise RuntimeError("quota exceeded, retry in 0.1s")
            return '{"score": 3}'
        return model

    got = {r.url: r for r in scoring.call_model(prompts, factory, partitions=2, pause_s=0).collect()}
    assert got["a"].reply == '{"score": 3}' and got["a"].model_error is None
    assert got["b"].reply is None and "quota" in got["b"].model_error
    assert F is not None


# Replies made up for the test, one per category and a few odd ones.
QUALITY_CASES = [
    (None, "429 quota exceeded", "quota_error"),
    (None, "ReadTimeout: timed out", "timeout_error"),
    ("", "ConnectionError", "other_error"),
    ("   ", None, "empty"),
    (None, None, "empty"),
    ("no json here", None, "no_json"),
    ("[1, 2]", None, "no_json"),
    ("{}", None, "empty_object"),
    ('{"score": "8/10"}', None, "bad_score"),
    ('{"score": null}', None, "bad_score"),
    ('Result: {"score": "6"} Thanks.', None, "usable"),
    ('{"score": 14}', None, "usable"),
    ('{"justification": "x"}', None, "usable"),
]


def test_reply_quality_categories(spark):
    import datetime as dt

    from jobsift.operators import scoring as ops

    rows = [(f"u{i}", r, e, dt.datetime(2026, 1, 1)) for i, (r, e, _) in enumerate(QUALITY_CASES)]
    df = spark.createDataFrame(rows, "url string, reply string, model_error string, "
                                     "replied_at timestamp")
    got = {r.category: (r.n, r.out_of_range) for r in ops.reply_quality(df).collect()}
    want = {}
    for _, _, cat in QUALITY_CASES:
        want[cat] = want.get(cat, 0) + 1
    assert {k: v[0] for k, v in got.items()} == want
    # score 14 and the default score 0 lie outside 1..10
    assert got["usable"][1] == 2


def test_showcase_limit_and_rank_lookup(spark, sf_mid):
    from jobsift.sources.tables import read_table

    offers = read_table(spark, sf_mid, "job_offers")
    full = [tuple(r) for r in ranking.ranked_showcase(offers).collect()]
    assert [tuple(r) for r in ranking.ranked_showcase(offers, limit=5).collect()] == full[:5]
    third = ranking.ranked_showcase(offers, rank=3).collect()
    assert [tuple(r) for r in third] == [full[2]]
    assert ranking.ranked_showcase(offers, rank=len(full) + 1).count() == 0
