"""The daily run, listing lifetimes, rule words and postings of unknown sites; invented pages are made up for the test."""

import json
from collections import Counter, defaultdict

import pytest
from compare import assert_same

from jobsift.operators import rules
from jobsift.plans import daily, harvest, queue
from jobsift.plans.rules import load_rules, rule_word_effects
from jobsift.sinks.runlog import RunLog
from jobsift.sources.tables import read_table


@pytest.fixture(scope="module")
def run(spark, sf_small):
    log = RunLog.fresh(spark, "daily_test")
    return log, daily.daily_update(spark, sf_small, log).collect()


def test_every_url_ends_where_its_stage_says(spark, sf_small, run):
    log, rows = run
    old = {r.url: r.status for r in read_table(spark, sf_small, "job_queue", ["url", "status"]).collect()}
    imported = {r.url for r in queue.import_entries(spark, sf_small).select("url").collect()}
    usable = {r.url for r in read_table(spark, sf_small, "job_pages").where("html != ''").select("url").collect()}
    assert len(rows) == len(old.keys() | imported) and {r.url for r in rows} == old.keys() | imported
    ends = {"prefiltered": {"filtered"}, "fetch_failed": {"error"}, "harvested": {"done", "filtered", "error"}}
    for r in rows:
        assert r.old_status == old.get(r.url)
        assert (r.stage == "untouched") == (r.old_status not in (None, "pending"))
        assert r.status in ends.get(r.stage, {r.old_status}) and r.status != "pending"
        assert r.stage not in ("fetch_failed", "harvested") or (r.stage == "harvested") == (r.url in usable)
    attempts = log.read_table(next(r for r in log.records() if "attempts" in r.tables), "attempts")
    assert sorted(r.url for r in attempts.collect()) == sorted(r.url for r in rows if r.stage in ("fetch_failed", "harvested"))


def test_stored_offers_keep_scores_and_none_is_lost(spark, sf_small, run):
    log, rows = run
    offers = {r.url: r for r in log.read_table(next(r for r in log.records() if "offers" in r.tables), "offers").collect()}
    before = read_table(spark, sf_small, "job_offers").collect()
    assert {r.url for r in before} <= offers.keys()
    for r in before:
        assert not r.skip_scoring or offers[r.url].skip_scoring
        assert r.matching_score is None or offers[r.url].matching_score is not None
    assert all(r.score == (offers[r.url].matching_score or {"score": None})["score"] for r in rows if r.url in offers)


def test_a_run_called_again_repeats_nothing(spark, sf_small, run):
    log, rows = run
    steps = len(log.records())
    assert sorted(daily.daily_update(spark, sf_small, log).collect()) == sorted(rows)
    assert len(log.records()) == steps


def test_listing_lifetimes_equal_their_statement(spark, sf_mid):
    assert_same(queue.listing_lifetimes(spark, sf_mid), queue.LISTING_LIFETIMES_SQL, sf_mid)


def alone(text, word):
    """Whether a place of the word in the text has no letter or digit at its sides."""
    core, at = word.strip(), text.find(word)
    while at >= 0:
        first = at + len(word) - len(word.lstrip())
        around = text[max(first - 1, 0):first] + text[first + len(core):first + len(core) + 1]
        if not any(c.isalnum() for c in around):
            return True
        at = text.find(word, at + 1)
    return False


def test_rule_words_equal_a_plain_count(spark, sf_mid):
    ruleset = load_rules(spark, sf_mid)
    offers = rules.classify(read_table(spark, sf_mid, "job_offers"), ruleset)
    texts = rules._normalised_texts()
    hits, inside, rescued, scores = Counter(), Counter(), Counter(), defaultdict(list)
    for score, t, d, c, outside in offers.select("matching_score.score", *texts.values(), rules.outside_area(
            ruleset, texts["_rule_c"])).collect():
        found = {}
        for name, words in ruleset.drop_rules:
            for word in set(words):
                where = [x for x in ((t, d) if name == "level_senior" else (c,)) if word in x]
                if where:
                    found[name, word] = any(alone(x, word) for x in where)
        hits.update(found.keys())
        inside.update(k for k, whole in found.items() if not whole)
        if len(found) == 1 and not outside:
            rescued.update(found.keys())
            scores[next(iter(found))] += [score] * (score is not None)
    rows = rule_word_effects(spark, sf_mid).collect()
    assert {(r.list_name, r.word) for r in rows} == {(n, w) for n, words in ruleset.drop_rules for w in words}
    for r in rows:
        k = r.list_name, r.word
        assert (r.hits, r.inside_only, r.rescued) == (hits[k], inside[k], rescued[k]), k
        assert r.avg_score == (pytest.approx(sum(scores[k]) / len(scores[k])) if scores[k] else None)
    assert sum(hits.values()) and sum(inside.values()) and sum(rescued.values())


def page(*scripts):
    return "<html><body>" + "".join(f'<script type="application/ld+json">{s}</script>' for s in scripts) + "</body></html>"


def test_offers_of_unknown_sites_are_recovered(spark, sf_small):
    found = harvest.recover_unknown_hosts(spark, sf_small).collect()
    assert found and len({r.url for r in found}) == len(found)
    assert not any("justjoin" in r.url.split("/")[2] or "rocketjobs" in r.url.split("/")[2] for r in found)
    for r in found:
        assert r.complete == (sum(bool(x) for x in (r.title, r.company, r.salary, r.location, r.description)) >= 3)


def test_daily_run_of_a_long_queue_takes_few_rounds(spark, sf_small, monkeypatch):
    monkeypatch.setattr(harvest, "DRAIN_BATCH", 1)
    monkeypatch.setattr(harvest, "DRAIN_ROUNDS", 2)
    log = RunLog.fresh(spark, "daily")
    assert daily.daily_update(spark, sf_small, log).where("status = 'pending'").isEmpty()
    assert RunLog(spark, f"{log.folder}/harvest").records()[0].params["rounds"] == "2"
