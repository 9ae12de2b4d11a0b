"""Damaged input, empty tables and batch sizes do not change or lose results."""

from pyspark.sql import functions as F
from jobsift.operators import reports, rules
from jobsift.operators import harvest as harvest_steps
from jobsift.plans import harvest
from jobsift.plans.rules import load_rules
from jobsift.sinks.runlog import RunLog
from jobsift.sources.tables import read_table

FILES = "file_id long, source string, path string, root_element string, xml string"


def test_summary_of_no_offers_has_totals(spark, sf_small):
    offers = read_table(spark, sf_small, "job_offers").limit(0)
    rows = reports.summary_report(offers).orderBy("position").collect()
    assert [(r.label, r.value) for r in rows] == [
        ("offers", "0"), ("with_salary", "0"), ("remote", "0"), ("avg_salary", "n/a")]


def test_a_long_queue_gets_larger_rounds():
    assert harvest.round_size(1) == harvest.round_size(100_000) == 50_000
    assert harvest.round_size(8_000_000) == 1_000_000


def test_summary_of_a_long_queue_takes_few_rounds(spark, sf_small, monkeypatch):
    log = RunLog.fresh(spark, "summary")
    monkeypatch.setattr(RunLog, "fresh", lambda *_: log)
    monkeypatch.setattr(harvest, "DRAIN_BATCH", 1)
    monkeypatch.setattr(harvest, "DRAIN_ROUNDS", 2)
    urls = harvest.harvest_batch_summary(spark, sf_small).agg(F.sum("urls")).first()[0]
    assert urls == read_table(spark, sf_small, "job_queue").where("status = 'pending'").count()
    assert log.records()[0].params["rounds"] == "2"


def test_only_complete_offers_are_searched_for_rule_words(spark, monkeypatch):
    # A page and a failed fetch made up for this test.
    page = "<h1>Tester</h1><a data-cy='company-name'>Acme</a><div data-cy='offer-location'>Gdynia</div>"
    fetched = spark.createDataFrame([("https://justjoin.example/a", page), ("https://justjoin.example/b", None)],
                                    "url string, html string").selectExpr(
        "*", "timestamp '2026-01-01' AS fetched_at", "0D AS elapsed_s")
    searched = []

    def spy(rows, ruleset, out, **texts):
        searched.extend(tuple(r) for r in rows.select(*[c.alias(name) for name, c in texts.items()]).collect())
        return rows.withColumn(out, F.lit(None).cast("string"))

    monkeypatch.setattr(rules, "with_drop_reason", spy)
    rows = harvest_steps.harvest_outcomes(fetched, rules.RuleSet([]), "run", F.col("fetched_at")).collect()
    assert {r.url[-1]: r.status for r in rows} == {"a": "done", "b": "error"}
    assert sorted(searched, key=str) == [("https://justjoin.example/a", "Tester", "Acme", "Gdynia", None), (None,) * 5]
