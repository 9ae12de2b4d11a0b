"""URL-queue steps.  Each takes the current queue snapshot and returns the next
one; the caller writes it to a new location (Parquet files are immutable).

Status changes are single projections with no shuffle, except where another
table must be matched on ``url`` (imports, outcomes, re-filtering).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions import text
from jobsift.operators import ranking, rules

QUEUE = schemas.QUEUE_COLUMNS
STATUSES = ["pending", "processing", "done", "filtered", "error"]


def upsert_queue(queue: DataFrame, entries: DataFrame, now) -> DataFrame:
    """Merge deduplicated sitemap entries into the queue.

    New URLs become ``pending`` with ``added_at = last_seen = now``; known ones
    change only ``last_seen`` and ``lastmod``/``lastmod_raw`` (nulls included);
    queue rows missing from the import are unchanged.  A full outer equi-join
    on the unique key.
    """
    now = F.lit(now).cast("timestamp")
    e = entries.select("url", F.col("source").alias("e_source"),
                       F.col("lastmod").alias("e_lastmod"),
                       F.col("lastmod_raw").alias("e_raw"), F.lit(True).alias("_listed"))
    q = queue.withColumn("_known", F.lit(True))
    j = q.join(e, "url", "full")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    known = F.coalesce(F.col("_known"), F.lit(False))
    new = listed & ~known

    def pick(col: str, for_new: Column) -> Column:
        return F.when(new, for_new).otherwise(F.col(col))

    return j.select(
        "url",
        pick("source", F.col("e_source")).alias("source"),
        pick("status", F.lit("pending")).alias("status"),
        pick("added_at", now).alias("added_at"),
        F.when(listed, now).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(listed, F.col("e_lastmod")).otherwise(F.col("lastmod")).alias("lastmod"),
        F.when(listed, F.col("e_raw")).otherwise(F.col("lastmod_raw")).alias("lastmod_raw"),
        *[pick(c, F.lit(None).cast(schemas.QUEUE[c].dataType)).alias(c)
          for c in QUEUE[7:]])


def with_prefilter_reason(queue: DataFrame, ruleset: rules.RuleSet) -> DataFrame:
    """Adds ``_reason``: the drop reason of a pending row judged by its URL
    alone (null = kept, and for every row that is not pending)."""
    none = F.lit(None).cast("string")
    judged = rules.with_drop_reason(queue, ruleset, "_url_reason", url="url", title=none,
                                    company=none, location=none, description=none)
    return judged.withColumn("_reason", F.when(F.col("status") == "pending",
                                               F.col("_url_reason"))).drop("_url_reason")


def prefilter(queue: DataFrame, ruleset: rules.RuleSet, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the drop rules to pending rows with the URL as the only text.
    ``keep=("_reason",)`` leaves each row's new drop reason beside the queue columns."""
    return _mark_filtered(with_prefilter_reason(queue, ruleset), keep)


def prefilter_changes(queue: DataFrame, ruleset: rules.RuleSet) -> DataFrame:
    """``(old_status, new_status, filter_reason, n)`` of the URL pre-filter, in
    one pass: the step is row-wise, so no before/after join is needed."""
    after = with_prefilter_reason(queue.select(F.col("status").alias("_old"), *QUEUE), ruleset)
    dropped = F.col("_reason").isNotNull()
    return (after.groupBy(
        F.col("_old").alias("old_status"),
        F.when(dropped, F.lit("filtered")).otherwise(F.col("status")).alias("new_status"),
        F.when(dropped, F.col("_reason")).otherwise(F.col("filter_reason")).alias("filter_reason"))
        .agg(F.count(F.lit(1)).alias("n")))


def _mark_filtered(q: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a ``_reason`` become ``filtered`` with that reason."""
    dropped = F.col("_reason").isNotNull()
    return q.withColumns({
        "status": F.when(dropped, F.lit("filtered")).otherwise(F.col("status")),
        "filter_reason": F.when(dropped, F.col("_reason")).otherwise(F.col("filter_reason")),
    }).select(*QUEUE, *keep)


def refilter(queue: DataFrame, offers: DataFrame, ruleset: rules.RuleSet,
             statuses=("pending",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Re-apply the drop rules to rows in ``statuses`` using stored offer details
    (``keep`` as in :func:`prefilter`).

    Only those rows are joined to the offers (a left join on ``url``); every
    other row passes through without a shuffle.
    """
    selected = F.col("status").isin(list(statuses))
    todo = queue.where(selected)
    rest = queue.where(~F.coalesce(selected, F.lit(False)))
    details = offers.select("url", *[F.col(c).alias(f"o_{c}") for c in
                                     ("title", "company", "location", "description")])
    joined = todo.join(details, "url", "left")
    judged = rules.with_drop_reason(joined, ruleset, "_reason", url="url", title="o_title",
                                    company="o_company", location="o_location",
                                    description="o_description")
    return _mark_filtered(judged, keep).unionByName(rest, allowMissingColumns=True)


def reset(queue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``processing`` -> ``pending`` (clearing ``processing_at``); ``error`` ->
    ``pending`` (clearing ``error`` and ``error_at``).  All branches read the
    old status, so no row changes twice.  Columns in ``keep`` stay beside the queue's."""
    s = F.col("status")
    was_processing, was_error = s == "processing", s == "error"
    return queue.withColumns({
        "status": F.when(was_processing | was_error, F.lit("pending")).otherwise(s),
        "processing_at": F.when(was_processing, F.lit(None)).otherwise(F.col("processing_at")),
        "error": F.when(was_error, F.lit(None)).otherwise(F.col("error")),
        "error_at": F.when(was_error, F.lit(None)).otherwise(F.col("error_at")),
    }).select(*QUEUE, *keep)


def claim_key() -> Column:
    """Claim order of pending rows: ``added_at`` ascending (nulls last), then
    url.  The instant is compared as epoch microseconds, so a key read back
    to the driver is an exact literal."""
    return F.struct(F.col("added_at").isNull().alias("k0"),
                    F.unix_micros("added_at").alias("k1"), F.col("url").alias("k2"))


def _key_literal(key) -> Column:
    return F.struct(F.lit(key[0]).alias("k0"), F.lit(key[1]).cast("bigint").alias("k1"),
                    F.lit(key[2]).cast("string").alias("k2"))


def _spark_struct_order(key: tuple) -> tuple:
    """Python sort key matching Spark's ascending struct order (nulls first)."""
    return tuple(part for v in key for part in (v is not None, v if v is not None else 0))


# Keys sampled to place the claim threshold (collected to the driver).
CLAIM_SAMPLE_KEYS = 100_000


def claim_cutoff(queue: DataFrame, n: int, sample_keys: int = CLAIM_SAMPLE_KEYS,
                 seed: int = 17):
    """Claim key of the ``n``-th pending row, or None when at most ``n`` rows
    are pending.

    A plain ``orderBy(...).limit(n)`` merges ``n`` keys from every scan
    partition in one task.  Here a sample of about ``sample_keys`` keys
    places a threshold with about ``max(2n, pending / sample_keys)`` keys
    under it; only those candidates go through the exact top-``n``.  If the
    sample undershoots, the threshold moves up the sample; past its end the
    top-``n`` runs over all pending keys.
    """
    keys = queue.where(F.col("status") == "pending").select(claim_key().alias("k"))
    total = keys.count()
    if total <= n:
        return None
    fraction = min(1.0, sample_keys / total)
    sample = sorted((tuple(r.k) for r in keys.sample(fraction=fraction, seed=seed).collect()),
                    key=_spark_struct_order)
    pos = math.ceil(2 * n * fraction)
    candidates = None
    while pos < len(sample):
        under = keys.where(F.col("k") <= _key_literal(sample[pos]))
        if under.count() >= n:
            candidates = under
            break
        pos = pos * 4 + 1
    candidates = keys if candidates is None else candidates
    top = candidates.orderBy(F.col("k.k0"), F.col("k.k1"), F.col("k.k2")).limit(n)
    return tuple(top.agg(F.max("k").alias("m")).first().m)


def claim(queue: DataFrame, n: int, now) -> tuple[DataFrame, DataFrame]:
    """Claim the oldest ``n`` pending rows (0 = all).

    The claim key of the ``n``-th row is found first (:func:`claim_cutoff`);
    every pending row at or below it is claimed in a plain projection, so
    neither the batch nor the queue is joined or shuffled.  Returns
    ``(batch, next_queue)``.
    """
    pending = F.col("status") == "pending"
    cutoff = claim_cutoff(queue, n) if n else None
    claimed = pending & (claim_key() <= _key_literal(cutoff)) if cutoff is not None else pending
    marked = queue.withColumn("_claimed", F.coalesce(claimed, F.lit(False))).withColumns({
        "status": F.when(F.col("_claimed"), F.lit("processing")).otherwise(F.col("status")),
        "processing_at": F.when(F.col("_claimed"), F.lit(now).cast("timestamp"))
                          .otherwise(F.col("processing_at"))})
    batch = marked.where("_claimed").select(*QUEUE)
    return batch, marked.select(*QUEUE)


def host_fetch_plan(queue: DataFrame) -> DataFrame:
    """Pending URLs in an order in which hosts take turns: ``url, host,
    host_pending, host_turn, claim_order``.

    The ``k``-th URL of every host comes before any host's next one.  Both
    numberings are distributed ranks, so a host with most of the queue is
    spread over tasks like any other rows.
    """
    by_age = [F.col("added_at").asc_nulls_last(), F.col("url").asc()]
    pending = queue.where(F.col("status") == "pending").select(
        "url", "added_at", F.lower(text.url_authority("url")).alias("host"))
    placed = ranking.global_rank(pending, [F.col("host").asc(), *by_age], "_place")
    hosts = placed.groupBy("host").agg(F.count(F.lit(1)).alias("host_pending"),
                                       F.min("_place").alias("_first"))
    turns = placed.join(hosts, "host").select(
        "url", "added_at", "host", "host_pending",
        (F.col("_place") - F.col("_first") + 1).alias("host_turn"))
    return ranking.global_rank(turns, [F.col("host_turn").asc(), *by_age], "claim_order").select(
        "url", "host", "host_pending", "host_turn", "claim_order")


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Per url the latest attempt by ``(attempted_at, attempt_id)``.  Repeated
    identical rows collapse naturally; ``max_by`` pre-aggregates map-side, so
    a URL retried millions of times costs one row per task before the shuffle."""
    rec = F.struct("attempted_at", "status", "filter_reason", "error")
    return (attempts.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.max_by(rec, F.struct("attempted_at", "attempt_id")).alias("a")))


def apply_outcomes(queue: DataFrame, attempts: DataFrame, only_newer: bool = False) -> DataFrame:
    """Write each URL's latest outcome into the queue status columns.

    With ``only_newer`` an attempt older than the row's ``processing_at`` is
    ignored, so outcomes can be applied in any order (streamed batches)."""
    j = queue.join(latest_attempts(attempts), "url", "left")
    has = F.col("a").isNotNull()
    if only_newer:
        has = has & (F.col("processing_at").isNull()
                     | (F.col("a.attempted_at") >= F.col("processing_at")))
    st = F.col("a.status")
    at = F.col("a.attempted_at")
    return j.withColumns({
        "status": F.when(has, st).otherwise(F.col("status")),
        "processing_at": F.when(has, at).otherwise(F.col("processing_at")),
        "done_at": F.when(has & (st == "done"), at).otherwise(F.col("done_at")),
        "filter_reason": F.when(has & (st == "filtered"), F.col("a.filter_reason"))
                          .otherwise(F.col("filter_reason")),
        "filtered_at": F.when(has & (st == "filtered"), at).otherwise(F.col("filtered_at")),
        "error": F.when(has & (st == "error"), F.col("a.error")).otherwise(F.col("error")),
        "error_at": F.when(has & (st == "error"), at).otherwise(F.col("error_at")),
    }).select(*QUEUE)


def listing_lifetimes(queue: DataFrame) -> DataFrame:
    """How long URLs stay listed on each feed: the Kaplan-Meier estimate, in whole days.

    A URL seen within a day of its feed's latest sighting is still open: it counts as at risk up to its age
    and never as closed.  URLs are counted per feed and day first, so the windows see one row for each day.
    """
    day = F.lit(86_400_000_000)
    seen, added = F.unix_micros("last_seen"), F.unix_micros("added_at")
    latest = queue.groupBy("source").agg(F.max(seen).alias("latest"))
    ages = queue.select("source", seen.alias("seen"), F.greatest(
        F.floor((seen - added) / day), F.lit(0)).cast("long").alias("day")).join(latest, "source")
    days = ages.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if(F.col("latest") - F.col("seen") >= day).alias("closed"))
    by_age = Window.partitionBy("source")
    counted = days.withColumn("at_risk", F.sum("urls").over(by_age.orderBy(F.col("day").desc())))
    stay = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        by_age.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.where("closed > 0").select("source", "day", "at_risk", "closed", stay.alias("share_open"))


def sync_states(offers: DataFrame, entries: DataFrame) -> DataFrame:
    """Per offer ``url, state, lastmod``: ``gone`` if no sitemap entry lists it,
    ``changed`` if its listed lastmod is later than the fetch, else ``current``.

    The entries of compressed sitemap files take far more memory than Spark expects, so they
    are exchanged by url and never broadcast."""
    listed = entries.select("url", "lastmod", F.lit(True).alias("_listed")).hint("merge")
    state = (F.when(F.col("_listed").isNull(), "gone")
             .when(F.col("lastmod") > F.col("fetched_at"), "changed").otherwise("current"))
    return offers.select("url", "fetched_at").join(listed, "url", "left").select(
        "url", state.alias("state"), "lastmod")


def requeue(queue: DataFrame, urls: DataFrame) -> DataFrame:
    """Finished rows (``done`` or ``filtered``) of the listed URLs become ``pending``."""
    again = urls.select("url", F.lit(True).alias("_again")).distinct().hint("merge")
    finished = F.col("_again") & F.col("status").isin("done", "filtered")
    return queue.join(again, "url", "left").withColumn(
        "status", F.when(finished, "pending").otherwise(F.col("status"))).select(*QUEUE)


def status_counts(queue: DataFrame, offers: DataFrame) -> DataFrame:
    """Queue size, rows per status and scored offers in one row.  The offer
    count is a scalar subquery, so the two tables are never joined."""
    scored = offers.agg(F.count_if(F.col("matching_score.score").isNotNull())).scalar()
    return queue.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
                     ).withColumn("scored", scored)


def recent_errors(queue: DataFrame, n: int = 5) -> DataFrame:
    return (queue.where(F.col("status") == "error")
            .orderBy(F.col("error_at").desc_nulls_last(), F.col("url").asc())
            .limit(n).select("url", "error", "error_at"))


def source_funnel(queue: DataFrame) -> DataFrame:
    counts = queue.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return counts.withColumn("done_share", F.col("done") / F.col("total"))


def change_counts(before: DataFrame, after: DataFrame, column: str = "status",
                  key: str = "url") -> DataFrame:
    """``(old, new, n)``: how many rows a step moved from each value of
    ``column`` to each other value.  A row present on one side only counts
    with a null on the other (``old`` null: added, ``new`` null: removed).
    One full outer equi-join on the unique key, then a partially aggregated
    count; the before and after snapshots are both read, never collected.
    """
    b = before.select(key, F.col(column).alias("old"), F.lit(True).alias("_b"))
    a = after.select(key, F.col(column).alias("new"), F.lit(True).alias("_a"))
    return (b.join(a, key, "full").groupBy("old", "new")
            .agg(F.count(F.lit(1)).alias("n")))
