"""Queue and harvest-log jobs against DuckDB statements and brute-force oracles."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from compare import assert_same
from jobsift import schemas
from jobsift.operators import attempts as attempt_ops
from jobsift.operators import queue as queue_ops
from jobsift.plans import attempts, queue
from jobsift.plans.rules import load_rules

SQL_CASES = [
    (queue, "status_counts", queue.STATUS_COUNTS_SQL, False),
    (queue, "recent_errors", queue.RECENT_ERRORS_SQL, True),
    (queue, "queue_source_funnel", queue.QUEUE_SOURCE_FUNNEL_SQL, False),
    (queue, "queue_reset", queue.QUEUE_RESET_SQL, False),
    (queue, "next_batch", queue.NEXT_BATCH_SQL, False),
    (queue, "apply_outcomes", queue.APPLY_OUTCOMES_SQL, False),
    (attempts, "run_stats", attempts.RUN_STATS_SQL, False),
    (attempts, "failure_streaks", attempts.FAILURE_STREAKS_SQL, False),
    (attempts, "host_failure_rates", attempts.HOST_FAILURE_RATES_SQL, False),
    (attempts, "host_yield", attempts.HOST_YIELD_SQL, False),
]


@pytest.mark.parametrize("mod,name,sql,ordered", SQL_CASES, ids=[c[1] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, mod, name, sql, ordered, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(mod, name)(spark, d), sql, d, ordered)


# ---- brute-force sitemap import ------------------------------------------------

_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
                  r"(Z|[+-][0-9]{2}:[0-9]{2})?")


def _parse(raw):
    if raw is None or not _ISO.fullmatch(raw):
        return None
    try:
        value = raw.replace("Z", "+00:00")
        value = re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", value)
        ts = pd.Timestamp(value)
    except ValueError:
        return None
    return ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")


# An & that begins no entity, outside CDATA, as which a strict parser cannot read it.
BARE_AMPERSAND = r"&(?!(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)(?![^<]*\]\]>)"


def _entries(tables_dir, kind):
    files = pd.read_parquet(os.path.join(tables_dir, "sitemap_files.parquet"))
    out = []
    for f in files.itertuples():
        root = ET.fromstring(re.sub(BARE_AMPERSAND, "&amp;", f.xml).encode("utf-8"))
        els = [e for e in root if e.tag.split("}")[-1].split(":")[-1] == kind]
        for pos, el in enumerate(els):
            kids = {c.tag.split("}")[-1].split(":")[-1]: (c.text or "") for c in el}
            url = kids.get("loc", "").strip() if "loc" in kids else None
            if not url:
                continue
            raw = kids["lastmod"].strip() if "lastmod" in kids else None
            ts = _parse(raw)
            out.append((f.file_id, pos, f.source, url, ts, None if ts is not None else raw))
    return out


def test_sitemap_import_matches_element_tree(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.url: r for r in queue.sitemap_import(spark, d).collect()}
    old = pd.read_parquet(os.path.join(d, "job_queue.parquet")).set_index("url")
    listed = {}
    for file_id, pos, source, url, ts, raw in sorted(_entries(d, "url")):
        e = listed.setdefault(url, {"source": source, "ts": None, "raw": None})
        if ts is not None and (e["ts"] is None or ts > e["ts"]):
            e["ts"] = ts
        if raw is not None and e["raw"] is None:
            e["raw"] = raw
    assert set(got) == set(old.index) | set(listed)
    now = dt.datetime(2027, 1, 1)
    for url, e in listed.items():
        r = got[url]
        want_ts = e["ts"].to_pydatetime().replace(tzinfo=None) if e["ts"] is not None else None
        assert r.lastmod == want_ts and r.last_seen == now, url
        assert r.lastmod_raw == (None if e["ts"] is not None else e["raw"]), url
        if url in old.index:
            assert r.status == old.loc[url, "status"] and r.source == old.loc[url, "source"]
        else:
            assert (r.status, r.source, r.added_at) == ("pending", e["source"], now)
    for url in set(old.index) - set(listed):
        assert got[url].last_seen == old.loc[url, "last_seen"].to_pydatetime().replace(tzinfo=None)


def test_sitemap_index_listing(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = sorted((r.file_id, r.url) for r in queue.sitemap_index_listing(spark, d).collect())
    want = sorted((e[0], e[3]) for e in _entries(d, "sitemap"))
    assert got == want and got


def test_reimport_adds_nothing(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = queue.sitemap_import(spark, d)
    entries = queue.import_entries(spark, d)
    again = queue_ops.upsert_queue(first, entries, queue.NOW)
    assert again.count() == first.count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


# ---- brute-force URL pre-filter --------------------------------------------------

def _norm(x):
    return " ".join((x or "").lower().split())


def _classify_url(url, words):
    t = _norm(url)
    c = _norm(" ".join([t, "", "", ""]))
    for name in ("level_senior", "blacklist", "non_tech_role", "industry_drop", "tech_drop"):
        if any(w in (t if name == "level_senior" else c) for w in words[name]):
            return name
    def has(n):
        return any(w in c for w in words[n])

    if not has("remote_words") and (has("hybrid_words") or has("onsite_words")) \
            and not has("allowed_cities"):
        return "location_outside_tricity"
    return None


def test_prefilter_matches_python(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rw = pd.read_parquet(os.path.join(d, "rule_words.parquet")).sort_values("position")
    words = {k: list(g.word) for k, g in rw.groupby("list_name")}
    old = pd.read_parquet(os.path.join(d, "job_queue.parquet")).set_index("url")
    got = {r.url: r for r in queue.queue_prefilter(spark, d).collect()}
    for url, row in old.iterrows():
        reason = _classify_url(url, words) if row.status == "pending" else None
        g = got[url]
        if reason:
            assert (g.status, g.filter_reason) == ("filtered", reason), url
        else:
            assert g.status == row.status, url
    changes = queue.prefilter_change_counts(spark, d).collect()
    assert sum(r.n for r in changes) == len(old)


def test_prefilter_and_reset_idempotent(spark, sf_small):
    q = spark.read.schema(schemas.QUEUE).parquet(f"{sf_small}/job_queue.parquet")
    rules_set = load_rules(spark, sf_small)
    once = queue_ops.prefilter(q, rules_set)
    assert sorted(map(tuple, queue_ops.prefilter(once, rules_set).collect())) == \
        sorted(map(tuple, once.collect()))
    r1 = queue_ops.reset(q)
    assert sorted(map(tuple, queue_ops.reset(r1).collect())) == sorted(map(tuple, r1.collect()))


def test_refilter_uses_offer_details(spark, sf_mid):
    got = queue.queue_refilter(spark, sf_mid)
    old = spark.read.parquet(f"{sf_mid}/job_queue.parquet")
    assert got.count() == old.count()
    changed = got.join(old.select("url", old.status.alias("old")), "url") \
                 .where("status <> old").collect()
    assert all(r.old == "pending" and r.status == "filtered" for r in changed)


def test_claim_all_and_ordering(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [{**{c: None for c in schemas.QUEUE_COLUMNS}, "url": u, "status": s, "added_at": a,
             "last_seen": t, "source": "x"}
            for u, s, a in [("b", "pending", t), ("a", "pending", t), ("c", "pending", None),
                            ("d", "done", t), ("e", "pending", t + dt.timedelta(1))]]
    q = spark.createDataFrame(rows, schemas.QUEUE)
    batch, _ = queue_ops.claim(q, 2, dt.datetime(2027, 1, 1))
    assert sorted(r.url for r in batch.collect()) == ["a", "b"]
    batch, nq = queue_ops.claim(q, 0, dt.datetime(2027, 1, 1))
    assert sorted(r.url for r in batch.collect()) == ["a", "b", "c", "e"]
    assert nq.where("status = 'processing'").count() == 4


def test_failure_streak_example(spark):
    t = dt.datetime(2026, 1, 1)
    seq = ["f"] * 4 + ["ok"] + ["f"] * 5
    rows = [(i, "r1", f"u{i}", "h", t + dt.timedelta(seconds=i), "fail", "error", None,
             "http_fetch_failed" if s == "f" else None, None, None) for i, s in enumerate(seq)]
    rows.append((99, "r1", None, "h", t, "error", "error", None, "missing url", None, None))
    rows.append((3, "r1", "u3", "h", t + dt.timedelta(seconds=3), "fail", "error", None,
                 "http_fetch_failed", None, None))
    df = spark.createDataFrame(rows, schemas.ATTEMPTS)
    got = {r.attempt_id: (r.streak, r.tripped) for r in attempt_ops.failure_streaks(df).collect()}
    assert [got[i][0] for i in range(10)] == [1, 2, 3, 4, 0, 1, 2, 3, 4, 5]
    assert [i for i in range(10) if got[i][1]] == [9] and 99 not in got


def test_failure_streaks_across_chunks(spark):
    """Streaks computed with tiny chunks equal a sequential count."""
    t = dt.datetime(2026, 1, 1)
    seq = ("f" * 7 + "s" + "f" * 3 + "ss" + "f" * 9 + "s" + "f" * 2)
    rows = [(i, "r1" if i % 5 else None, f"u{i}", "h", t + dt.timedelta(seconds=i), "fail",
             "error", None, "http_fetch_failed" if c == "f" else None, None, None)
            for i, c in enumerate(seq)]
    df = spark.createDataFrame(rows, schemas.ATTEMPTS)
    want, runs = {}, {}
    for i, c in enumerate(seq):
        key = "r1" if i % 5 else None
        runs[key] = runs.get(key, 0) + 1 if c == "f" else 0
        want[i] = runs[key]
    for chunk in (1, 3, 100):
        got = {r.attempt_id: r.streak
               for r in attempt_ops.failure_streaks(df, chunk_rows=chunk).collect()}
        assert got == want, chunk


def test_change_counts(spark):
    rows = [("a", "pending"), ("b", "error"), ("c", "processing"), ("d", "done")]
    before = spark.createDataFrame(rows, "url string, status string")
    after = spark.createDataFrame([("a", "filtered"), ("b", "pending"), ("c", "pending"),
                                   ("e", "pending")], "url string, status string")
    got = {(r.old, r.new): r.n for r in queue_ops.change_counts(before, after).collect()}
    assert got == {("pending", "filtered"): 1, ("error", "pending"): 1,
                   ("processing", "pending"): 1, ("done", None): 1, (None, "pending"): 1}


@pytest.mark.parametrize("n,sample_keys", [(30, 50), (30, 10_000), (1, 5), (400, 40)])
def test_claim_cutoff_matches_sorting(spark, n, sample_keys):
    """The sampled threshold gives the same cutoff as sorting every key, with
    tied and missing added_at values among the pending rows."""
    t = dt.datetime(2026, 3, 1)
    base = {c: None for c in schemas.QUEUE_COLUMNS}
    rows = []
    for i in range(600):
        added = None if i % 37 == 0 else t + dt.timedelta(minutes=(i * 7919) % 50)
        rows.append({**base, "url": f"https://x.example/{(i * 104729) % 1000:04d}-{i}",
                     "source": "s", "status": "pending" if i % 5 else "done",
                     "added_at": added, "last_seen": t})
    queue = spark.createDataFrame(rows, schemas.QUEUE)
    pending = [r for r in rows if r["status"] == "pending"]
    order = sorted(pending, key=lambda r: (r["added_at"] is None,
                                           r["added_at"] or t, r["url"]))
    got = queue_ops.claim_cutoff(queue, n, sample_keys=sample_keys)
    assert got[2] == order[n - 1]["url"]
    batch, _ = queue_ops.claim(queue, n, dt.datetime(2027, 1, 1))
    assert sorted(r.url for r in batch.collect()) == sorted(r["url"] for r in order[:n])
