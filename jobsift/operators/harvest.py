"""Harvest steps: fetch results to outcomes, stored offers and the attempt log.

A harvest takes fetch results (one row per fetch: ``url, html, fetched_at,
elapsed_s``, plus the queue's ``lastmod``/``lastmod_raw`` when known), parses
every usable page once in the DOM pass, scores completeness, classifies the
offer with the drop rules and decides one outcome per fetch:

=====================  ==========  ==============================  =======
condition              status      error / filter_reason           outcome
=====================  ==========  ==============================  =======
no url                 error       ``missing url``                 error
no HTML                error       ``http_fetch_failed``           fail
extraction raised      error       message and traceback           error
fewer than 3 fields    error       ``low_extraction_score:n/6``    fail
a drop rule fires      filtered    the rule's reason               success
otherwise              done                                        success
=====================  ==========  ==============================  =======

Successful fetches (the last two lines) store their offer.  Every step is a
projection, a union or an equi-join on ``url``; only the DOM pass runs Python,
and it sees only rows that carry HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions import text
from jobsift.operators import extract, rules

MISSING_URL = "missing url"
FETCH_FAILED = "http_fetch_failed"
LOW_SCORE = "low_extraction_score"
N_SCORED_FIELDS = 6

OFFER_FIELDS = ["source", "title", "company", "salary", "location", "stack",
                "description", "posted_at"]
# Columns of one harvest outcome: the attempt-log row plus the extracted offer.
OUTCOME_COLUMNS = ([f.name for f in schemas.ATTEMPTS.fields]
                   + OFFER_FIELDS + ["lastmod", "lastmod_raw", "fetched_at", "stored"])


def fetch_from_archive(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Offline fetch: the archived HTML of each batch URL (left join on
    ``url``); a URL without a usable archived page gets null HTML, which the
    harvest treats as a failed fetch."""
    pages = archive.select("url", "html", "fetched_at",
                           *(["elapsed_s"] if "elapsed_s" in archive.columns else []))
    if "elapsed_s" not in pages.columns:
        pages = pages.withColumn("elapsed_s", F.lit(None).cast("double"))
    return batch.join(pages, "url", "left")


def in_claim_order(now, rank: str = "claim_rank") -> Column:
    """The time logged for an attempt on an archived page: ``now`` for the first
    claimed URL and a microsecond more for each after it, so that attempts
    sort in the order in which they were claimed."""
    return F.timestamp_micros(F.unix_micros(F.lit(now).cast("timestamp")) + F.col(rank) - 1)


def batch_of(now, size: int) -> Column:
    """The batch, from 1, of an attempt timed by :func:`in_claim_order`, with ``size`` URLs each."""
    place = F.unix_micros("attempted_at") - F.unix_micros(F.lit(now).cast("timestamp"))
    return F.floor(place / F.lit(size)) + 1


def attempt_id(*cols: str) -> Column:
    """A stable 64-bit id of one attempt, so a re-run of the same batch logs
    copies (equal ids) instead of new attempts."""
    return F.xxhash64(*[F.col(c) for c in cols])


def harvest_outcomes(fetched: DataFrame, ruleset: rules.RuleSet, run_id: str | Column,
                     attempted_at: Column, min_fields: int = 3,
                     id_columns: tuple[str, ...] = ("run_id", "url"),
                     spread_input: bool = True) -> DataFrame:
    """One outcome row per fetch (columns ``OUTCOME_COLUMNS``).

    ``attempted_at`` is the instant logged for each attempt (a literal for a
    claimed batch, the fetch time for streamed pages).  ``id_columns`` name
    the columns hashed into ``attempt_id``.  ``spread_input=False`` parses
    the fetches where they lie (input already split for parsing).
    """
    for c in ("lastmod", "lastmod_raw"):
        if c not in fetched.columns:
            fetched = fetched.withColumn(c, F.lit(None).cast(schemas.QUEUE[c].dataType))
    base = fetched.select(
        "url", "html", "fetched_at", F.col("elapsed_s").cast("double").alias("elapsed_s"),
        "lastmod", "lastmod_raw", F.lit(run_id).alias("run_id"),
        attempted_at.cast("timestamp").alias("attempted_at"))
    base = base.withColumn("attempt_id", attempt_id(*id_columns)).withColumn(
        "_fetched", F.col("url").isNotNull() & text.present("html"))
    keep = ["attempt_id", "run_id", "attempted_at", "fetched_at", "elapsed_s",
            "lastmod", "lastmod_raw", "_fetched"]
    # One pass over every fetch: rows without HTML skip the parse inside it,
    # so the fetch plan upstream is evaluated once.
    rows = extract.resolve(extract.dom_pass(base, keep=keep, spread_input=spread_input),
                           min_fields, keep=keep)
    no_url = F.col("url").isNull()
    fetched_ok = F.col("_fetched")
    raised = F.col("parse_error").isNotNull()
    low = ~F.coalesce(F.col("passed"), F.lit(False))
    # Only complete offers need a reason; the texts of other fetches are not searched.
    texts = {c: F.when(F.col("passed"), F.col(c)) for c in ("url", "title", "company", "location", "description")}
    rows = rules.with_drop_reason(rows, ruleset, "_reason", **texts)
    outcome = (F.when(no_url, "error").when(~fetched_ok, "fail").when(raised, "error")
               .when(low, "fail").otherwise("success"))
    status = (F.when(no_url | ~fetched_ok | raised | low, "error")
              .when(F.col("_reason").isNotNull(), "filtered").otherwise("done"))
    error = (F.when(no_url, F.lit(MISSING_URL)).when(~fetched_ok, F.lit(FETCH_FAILED))
             .when(raised, F.col("parse_error"))
             .when(low, F.format_string(f"{LOW_SCORE}:%d/{N_SCORED_FIELDS}",
                                        F.col("n_fields"))))
    score = F.when(fetched_ok & ~raised, F.col("extraction_score"))
    return rows.select(
        "attempt_id", "run_id", "url", text.url_authority("url").alias("host"),
        "attempted_at", outcome.alias("outcome"), status.alias("status"),
        F.when(status == "filtered", F.col("_reason")).alias("filter_reason"),
        error.alias("error"), score.cast("double").alias("extraction_score"),
        "elapsed_s", *OFFER_FIELDS, "lastmod", "lastmod_raw", "fetched_at",
        (outcome == "success").alias("stored"))


def attempts_of(outcomes: DataFrame) -> DataFrame:
    """The attempt-log rows of harvest outcomes."""
    return outcomes.select(*[f.name for f in schemas.ATTEMPTS.fields])


def batch_summary(outcomes: DataFrame, offers: DataFrame, batch: Column) -> DataFrame:
    """Per batch how its URLs ended, and how many offers are new or updated."""
    known = offers.select("url", F.lit(True).alias("_known"))
    rows = outcomes.select("url", "status", "error", "stored", batch.alias("batch")).join(
        known, "url", "left")
    failed, low = F.col("error") == FETCH_FAILED, F.col("error").startswith(LOW_SCORE)
    return rows.groupBy("batch").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if(failed).alias("fetch_failed"),
        F.count_if((F.col("status") == "error") & ~failed & ~low).alias("errors"),
        F.count_if(low).alias("low_score"),
        F.count_if(F.col("status") == "filtered").alias("filtered"),
        F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("stored") & F.col("_known").isNull()).alias("new_offers"),
        F.count_if(F.col("stored") & F.col("_known")).alias("updated_offers"))


def latest_extractions(outcomes: DataFrame) -> DataFrame:
    """Per url the stored extraction of the latest fetch (``max_by`` on
    ``(fetched_at, attempt_id)``, partially aggregated before the shuffle).
    Other fetches have no place in that order; a filter before the aggregate would
    copy the whole extraction into its condition."""
    rec = F.struct(*OFFER_FIELDS, "lastmod", "lastmod_raw", "fetched_at", "attempted_at")
    place = F.when(F.col("stored"), F.struct("fetched_at", "attempt_id"))
    return (outcomes.groupBy("url").agg(F.max_by(rec, place).alias("e"))
            .where(F.col("e").isNotNull())
            .select("url", "e.*"))


def upsert_offers(offers: DataFrame, extracted: DataFrame, now,
                  only_newer: bool = False) -> DataFrame:
    """Merge extracted offers (one row per url) into the stored offers.

    A matched offer has its extracted fields and ``fetched_at`` overwritten,
    nulls included; ``lastmod``/``lastmod_raw`` change only when the harvest
    supplied either; ``created_at``, the match score and the skip flags stay.
    A new offer gets ``created_at = now`` (with ``now=None``, the time of
    the attempt that extracted it).  With ``only_newer`` an extraction
    older than the stored ``fetched_at`` is ignored, which makes the merge
    independent of the order in which fetches arrive.  One full outer
    equi-join on the unique key.
    """
    if "attempted_at" not in extracted.columns:
        extracted = extracted.withColumn("attempted_at", F.lit(None).cast("timestamp"))
    e = extracted.select("url", *[F.col(c).alias(f"e_{c}") for c in
                                  OFFER_FIELDS + ["lastmod", "lastmod_raw", "fetched_at",
                                                  "attempted_at"]],
                         F.lit(True).alias("_new"))
    o = offers.select(*schemas.OFFER_COLUMNS, F.lit(True).alias("_old"))
    j = o.join(e, "url", "full")
    has_new = F.coalesce(F.col("_new"), F.lit(False))
    has_old = F.coalesce(F.col("_old"), F.lit(False))
    take = has_new
    if only_newer:
        take = has_new & (~has_old | F.col("fetched_at").isNull()
                          | (F.col("e_fetched_at") >= F.col("fetched_at")))
    given_lastmod = F.col("e_lastmod").isNotNull() | F.col("e_lastmod_raw").isNotNull()

    def over(c: str) -> Column:
        return F.when(take, F.col(f"e_{c}")).otherwise(F.col(c)).alias(c)

    now = F.col("e_attempted_at") if now is None else F.lit(now).cast("timestamp")
    cols = []
    for c in schemas.OFFER_COLUMNS:
        if c == "url":
            cols.append(F.col("url"))
        elif c in OFFER_FIELDS or c == "fetched_at":
            cols.append(over(c))
        elif c in ("lastmod", "lastmod_raw"):
            cols.append(F.when(take & given_lastmod, F.col(f"e_{c}"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.when(has_old, F.col(c)).otherwise(now).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def refresh_offers(offers: DataFrame, targets: DataFrame, archive: DataFrame,
                   min_fields: int = 0) -> tuple[DataFrame, DataFrame]:
    """Re-extract ``targets`` (offer rows) from archived pages and overwrite
    their extracted fields and ``fetched_at``; no gate and no rules.  A URL
    without a usable page changes nothing; scores, skip flags, ``created_at``
    and ``lastmod`` stay.  Returns ``(next_offers, refreshed)`` where
    ``refreshed`` lists the URLs that were rewritten with their new fields.
    """
    pages = targets.select("url").distinct().join(archive.select("url", "html", "fetched_at"),
                                                 "url", "inner")
    keep = ["fetched_at"]
    fresh = extract.resolve(extract.dom_pass(pages, keep=keep), min_fields, keep=keep)
    fresh = fresh.where(F.col("parse_error").isNull()).select(
        "url", *OFFER_FIELDS, "fetched_at")
    e = fresh.select("url", *[F.col(c).alias(f"e_{c}") for c in OFFER_FIELDS + ["fetched_at"]],
                     F.lit(True).alias("_hit"))
    j = offers.join(e, "url", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.col(f"e_{c}")).otherwise(F.col(c)).alias(c)
            if c in OFFER_FIELDS or c == "fetched_at" else F.col(c)
            for c in schemas.OFFER_COLUMNS]
    return j.select(*cols), fresh
