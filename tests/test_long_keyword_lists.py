"""Keyword lists of any length give the same flags; the long ones are made up for the test."""

from pyspark.sql import functions as F

from jobsift.functions import keywords, text
from jobsift.operators import rules
from jobsift.plans.rules import load_rules
from jobsift.sources.tables import read_table


def test_small_lists_give_the_same_flags_with_the_automaton(spark, sf_small, monkeypatch):
    offers, ruleset = read_table(spark, sf_small, "job_offers"), load_rules(spark, sf_small)
    jobs = [rules.tag_keywords, rules.classify, rules.location_eligible, rules.with_priority]
    before = [job(offers, ruleset).drop("matching_score").collect() for job in jobs]
    monkeypatch.setattr(keywords, "MANY_WORDS", 0)
    after = [job(offers, ruleset).drop("matching_score").collect() for job in jobs]
    assert list(map(sorted_rows, before)) == list(map(sorted_rows, after))


def sorted_rows(rows):
    return sorted(map(repr, rows))


def test_a_hundred_thousand_words(spark):
    words = [f"word{n}x" for n in range(100_000)]
    table = spark.createDataFrame([("blacklist", 1, n, w) for n, w in enumerate(words)]
                                  + [("city_rank", None, n, f"city{n}x") for n in range(2, 1000)],
                                  "list_name string, rule_order int, position int, word string")
    ruleset = rules.RuleSet.from_table(table)
    offers = spark.createDataFrame([(1, "a word99999x b", "near City700x, city20x"), (2, "word100000x", "City1x"), (3, None, None)],
                                   "url string, title string, location string").withColumns(
        {"company": F.lit(None).cast("string"), "description": F.lit(""), "stack": F.lit(None).cast("array<string>")})
    found = rules.with_priority(rules.classify(offers, ruleset), ruleset).orderBy("url").collect()
    assert [(r.drop, r.reason, r.city_rank) for r in found] == [(True, "blacklist", 20), (False, None, 6), (False, None, 6)]


def test_overlapping_empty_and_repeated_words(spark):
    df = spark.createDataFrame([("abcd",), ("zażółć",), ("",), (None,)], "t string")
    ranks = [("bcd", 5), ("abc", 7), ("bc", 6), ("bc", 9), ("ż", 3)]
    assert [r[0] for r in df.select(keywords.least_match(F.col("t"), ranks)).collect()] == [5, 3, None, None]
    assert [r[0] for r in df.select(keywords.least_match(F.col("t"), [*ranks, ("", 4)])).collect()] == [4, 3, 4, None]
    assert [r[0] for r in df.select(text.contains_any(F.col("t"), [str(n) for n in range(999)])).collect()] == [False] * 4
