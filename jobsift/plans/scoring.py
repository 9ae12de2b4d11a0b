"""Model-scoring jobs: prompts, model calls, reply merges, skips and clean-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import ranking, scoring
from jobsift.plans.ranking import shortlist
from jobsift.plans.rules import load_rules
from jobsift.sinks import files
from jobsift.sinks.runlog import RunLog
from jobsift.sources.tables import read_table

# Fixed clock and model label of the scoring jobs, so reruns give equal tables.
SCORED_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
MODEL_NAME = "lm-small-2"


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring prompt per shortlisted offer, from the CV and the offer."""
    cv = scoring.profile_text(read_table(spark, tables_dir, "cv_profile"))
    return scoring.build_prompts(shortlist(spark, tables_dir), cv)


def parse_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, "model_replies")
    return scoring.parse_replies(replies, MODEL_NAME, SCORED_AT).drop("replied_at")


def model_reply_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many model replies are usable, and why the others are not."""
    return scoring.reply_quality(read_table(spark, tables_dir, "model_replies"))


def apply_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest usable reply per offer into its match score; the new
    offers snapshot is written and its score columns are returned."""
    offers = read_table(spark, tables_dir, "job_offers")
    parsed = scoring.parse_replies(read_table(spark, tables_dir, "model_replies"),
                                   MODEL_NAME, SCORED_AT)
    merged = scoring.merge_scores(offers, scoring.latest_scores(parsed))
    snap = files.snapshot(merged, "job_offers")
    return snap.select("url", F.col("matching_score.score").alias("score"),
                       F.col("matching_score.justification").alias("justification"),
                       F.col("matching_score.model").alias("model"),
                       F.col("matching_score.scored_at").alias("scored_at"))


def apply_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    decisions = read_table(spark, tables_dir, "skip_decisions")
    snap = files.snapshot(scoring.apply_skips(offers, decisions), "job_offers")
    return snap.select("url", "skip_scoring", "skip_reason")


def invalidate_scores(spark: SparkSession, tables_dir: str,
                      null_is_missing: bool = False) -> DataFrame:
    offers = read_table(spark, tables_dir, "job_offers")
    removed = (offers.where(F.col("matching_score").isNotNull()
                            & scoring.stale_score(null_is_missing)).count())
    snap = files.snapshot(scoring.invalidate_scores(offers, null_is_missing), "job_offers")
    files.write_counts(spark, "invalidate_scores", {"removed": removed})
    return snap.select("url", F.col("matching_score.score").alias("score"))


def score_offers_with_model(spark: SparkSession, tables_dir: str, model_factory,
                            log: RunLog | None = None, partitions: int = 1,
                            pause_s: float = scoring.CALL_PAUSE_S) -> DataFrame:
    """Send each shortlisted prompt to the model and return the stored replies.

    ``model_factory`` builds one client (a callable from prompt to reply) per
    partition.  With the ``log`` of a stopped run, only prompts without a
    stored reply are sent.
    """
    return scoring.send_prompts(build_prompts(spark, tables_dir), model_factory,
                                log or RunLog.fresh(spark, "model_replies"), partitions, pause_s)


def resume_scoring(spark: SparkSession, tables_dir: str, model_factory=None, partitions: int = 1,
                   pause_s: float = scoring.CALL_PAUSE_S, log: RunLog | None = None) -> DataFrame:
    """Score every waiting offer from stored replies, and ask the model only
    about the others.

    Stores the reused scores in the next offers snapshot and the prompts still
    to be sent; with a ``model_factory`` it also sends them and stores the
    replies in ``log``.  With the ``log`` of a stopped run it goes on there, and
    pays for no reply twice.  Returns what each waiting offer had before these calls.
    """
    offers = read_table(spark, tables_dir, "job_offers")
    replies = read_table(spark, tables_dir, "model_replies")
    waiting = ranking.waiting_offers(offers, load_rules(spark, tables_dir))
    winners = scoring.latest_scores(scoring.parse_replies(replies, MODEL_NAME, SCORED_AT))
    states = files.snapshot(scoring.resume_states(waiting, replies, winners), "scoring_states")
    files.snapshot(scoring.merge_scores(offers, states.select("url", "new_score")), "job_offers")
    unscored = offers.join(states.where(F.col("state") != "reused"), "url", "left_semi")
    cv = scoring.profile_text(read_table(spark, tables_dir, "cv_profile"))
    prompts = files.snapshot(scoring.build_prompts(unscored, cv), "prompts")
    if model_factory is not None:
        scoring.send_prompts(prompts, model_factory, log or RunLog.fresh(spark, "model_replies"),
                             partitions, pause_s)
    return states.select("url", "state", "calls", F.col("new_score.score").alias("score"))
