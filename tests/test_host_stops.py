"""Runs that give up on a host after failed fetches in a row; all sites are made up for the test."""

import random

from pyspark.sql import functions as F

from jobsift.operators import attempts, fetch
from jobsift.plans import harvest
from jobsift.sinks.runlog import RunLog
from jobsift.sources.tables import read_table


def played_through(fetches, threshold=5):
    """(url, run, failures) by playing every run: fetches are (host, place, url, fetched)."""
    left, run, found = sorted(fetches), 0, {}
    while left:
        run, failed, stopped = run + 1, {}, []
        for fetch_ in left:
            host, _, url, fetched = fetch_
            if failed.get(host, 0) == threshold:
                stopped.append(fetch_)
                continue
            failed[host] = 0 if fetched else failed.get(host, 0) + 1
            found[url] = run, failed[host]
        left = stopped
    return found


def test_runs_equal_those_played_through(spark):
    rng = random.Random(3)
    fetches = [(host, i, f"{host}/{i}", rng.random() < share) for host, share, n in
               [("never", 0, 37), ("rarely", .15, 90), ("often", .8, 40), ("always", 1, 6), ("", .1, 20)] for i in range(n)]
    df = spark.createDataFrame(rng.sample(fetches, len(fetches)), "host string, place long, url string, fetched boolean")
    for chunk in (7, 100_000):
        found = attempts.host_runs(df, [F.col("place").asc()], chunk_rows=chunk).collect()
        assert {r.url: (r.run, r.failures) for r in found} == played_through(fetches)
    assert not attempts.host_runs(df.limit(0), [F.col("place").asc()]).take(1)


def site(good):
    return lambda: lambda url: (200, "<html>") if url in good else (500, None)


def test_a_failing_host_is_asked_for_nothing_more(spark):
    urls = [f"https://{host}.example/{i:02d}" for host in ("down", "shaky", "up") for i in range(20)]
    good = {u for i, u in enumerate(urls) if "up" in u or "shaky" in u and i % 4 == 0}
    batch = spark.createDataFrame([(u,) for u in urls], "url string").repartition(7)
    asked = {r.url: r.html for r in fetch.fetch_pages(batch, site(good), stop_after=5).collect()}
    assert {u: h is not None for u, h in asked.items()} == {u: u in good for u in urls if "down" not in u or u < "https://down.example/05"}


def test_urls_of_a_host_given_up_stay_pending(spark, sf_small):
    queue = read_table(spark, sf_small, "job_queue").limit(40).withColumns(
        {"status": F.lit("pending"), "url": F.concat(F.lit("https://down.example/"), F.monotonically_increasing_id())}).persist()
    log = RunLog.fresh(spark, "stops")
    paths = harvest.run_batch(queue, read_table(spark, sf_small, "job_offers"), harvest.live_fetch(site(set())),
                              harvest.load_rules(spark, sf_small), 12, harvest.NOW, "run", log, 0)
    after = {r.status: r["count"] for r in spark.read.parquet(paths["queue"]).groupBy("status").count().collect()}
    assert after == {"error": 5, "pending": 35} and spark.read.parquet(paths["attempts"]).count() == 5


def test_all_pending_urls_of_the_tables_are_tried(spark, sf_small):
    found = harvest.harvest_with_host_stops(spark, sf_small).collect()
    usable = {r.url for r in read_table(spark, sf_small, "job_pages").where("html != ''").select("url").collect()}
    pending = read_table(spark, sf_small, "job_queue").where("status = 'pending'").select(
        "url", F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)).alias("host"),
        F.coalesce(F.unix_micros("added_at"), F.lit(1 << 62)).alias("added")).collect()
    expected = played_through([(r.host, (r.added, r.url), r.url, r.url in usable) for r in pending])
    assert {r.url: (r.run, r.failures) for r in found} == expected
    assert all(r.fetched == (r.url in usable) == (r.failures == 0) for r in found)
