"""Shortlists, rankings and exports of offers.

Top-k selections are ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition.  A rank over
*all* rows (the full showcase and the exports) uses :func:`global_rank`,
which keeps the sort distributed instead of funnelling every row through one
window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import labels, text
from jobsift.functions.dates import epoch_micros
from jobsift.operators import enrich, rules

SNIPPET_CHARS = 160
ELLIPSIS = "…"


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column numbering all rows in ``order``.

    The rows are range-partitioned and sorted, tagged with an id that grows
    in sort order inside each partition, and materialised with a reliable
    checkpoint so the ids are stable.  Each row's rank is the number of rows
    in earlier partitions (a running sum over one row per partition, broadcast
    back) plus its place in its own partition.  ``order`` must be a total
    order (end it with a unique column).
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = (ordered.groupBy((F.col("_mid").bitwiseAND(F.lit(-(1 << 33)))).alias("_pid"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    offsets = part.select("_pid", "_first", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    # One row per partition of the sorted data: bounded by the partition count.
    ranked = ordered.join(F.broadcast(offsets),
                          F.col("_mid").bitwiseAND(F.lit(-(1 << 33))) == F.col("_pid"))
    rank = (F.col("_off") + F.col("_mid") - F.col("_first") + 1)
    return ranked.withColumn(name, rank).drop("_mid", "_pid", "_first", "_off")


def unscored_unskipped(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("matching_score").isNull()
                        & ~F.coalesce(F.col("skip_scoring"), F.lit(False)))


def scoring_candidates(offers: DataFrame, ruleset: rules.RuleSet, limit: int = 20,
                       pool: int | None = None) -> DataFrame:
    """Two-stage shortlist for model scoring.

    1. unscored, unskipped offers; 2. the newest ``pool`` of them by raw
    ``posted_at`` text, then ``lastmod``, ``fetched_at``, ``created_at``
    (nulls last) and url; 3. location-eligible ones; 4. topic match first,
    city rank, then the four dates as instants (unparsed = epoch 0); ties keep
    step 2's order.  ``pool=0`` removes the pool cut.
    """
    if pool is None:
        pool = max(50, 5 * limit)
    newest = [F.col("posted_at").desc_nulls_last(), F.col("lastmod").desc_nulls_last(),
              F.col("fetched_at").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
              F.col("url").asc()]
    stage = unscored_unskipped(offers).orderBy(*newest)
    if pool:
        stage = stage.limit(pool)
    stage = enrich.with_timestamps(rules.with_priority(
        rules.location_eligible(stage, ruleset), ruleset))
    priority = [F.col("topic_match").desc(), F.col("city_rank").asc(),
                F.col("posted_epoch").desc(), F.coalesce(epoch_micros("lastmod"), F.lit(0)).desc(),
                epoch_micros("fetched_at").desc(), epoch_micros("created_at").desc()]
    order = priority + newest
    top = stage.orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def waiting_offers(offers: DataFrame, ruleset: rules.RuleSet) -> DataFrame:
    """Unscored, unskipped offers in a place or mode that suits the candidate."""
    return rules.location_eligible(unscored_unskipped(offers), ruleset)


def candidate_count(offers: DataFrame, ruleset: rules.RuleSet) -> DataFrame:
    return waiting_offers(offers, ruleset).agg(F.count(F.lit(1)).alias("n"))


def review_cards(candidates: DataFrame) -> DataFrame:
    """Display fields of shortlisted offers; gaps show as ``-``."""
    stack_text = F.array_join("stack", ", ")
    posted = (F.when(text.present("posted_at"), F.col("posted_at"))
               .when(F.col("lastmod").isNotNull(),
                     F.date_format("lastmod", "yyyy-MM-dd HH:mm:ss"))
               .otherwise(F.lit("-")))
    return candidates.select(
        "rank", "url", text.or_dash("title").alias("title"),
        text.or_dash("company").alias("company"), text.or_dash("location").alias("location"),
        labels.mode_label(labels.work_mode("location", "description")).alias("mode_label"),
        text.or_dash("salary").alias("salary"),
        F.when(F.col("stack").isNull() | (F.coalesce(stack_text, F.lit("")) == ""), F.lit("-"))
         .otherwise(stack_text).alias("stack_text"),
        posted.alias("posted"), "description")


def scored(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("matching_score.score").isNotNull()).withColumn(
        "score", F.col("matching_score.score"))


def score_order() -> list[Column]:
    """Score descending, then url."""
    return [F.col("score").desc(), F.col("url").asc()]


def top_matches(offers: DataFrame, limit: int | None = 10) -> DataFrame:
    s = scored(offers)
    if limit is None:
        return global_rank(s, score_order()).orderBy("rank")
    top = s.orderBy(*score_order()).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*score_order())).cast("int"))


def stars(score: Column) -> Column:
    """``score / 2`` rounded half to even, clamped to 0..5."""
    return F.least(F.greatest(F.bround(score / 2.0, 0), F.lit(0)), F.lit(5)).cast("int")


def snippet(description: Column, limit: int = SNIPPET_CHARS) -> Column:
    clean = text.collapse(description)
    short = F.when(F.char_length(clean) <= limit, clean).otherwise(
        F.concat(F.substring(clean, 1, limit - 1), F.lit(ELLIPSIS)))
    return F.when(text.is_empty(description), F.lit("-")).otherwise(short)


def ranked_showcase(offers: DataFrame, limit: int | None = None,
                    rank: int | None = None) -> DataFrame:
    """Scored offers ranked by score (then url) with star rating, score text,
    ``-`` for absent text and a short description snippet.

    ``limit`` keeps the best ``limit`` (a top-k, no global sort); ``rank``
    looks up the offer at that 1-based rank (none when out of range).  With
    neither, every scored offer is ranked by :func:`global_rank`.
    """
    s = scored(offers)
    if limit is not None or rank is not None:
        k = min(x for x in (limit, rank) if x is not None)
        top = s.orderBy(*score_order()).limit(max(k, 0))
        # At most ``k`` rows reach this window.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*score_order()))
                                .cast("int"))
        if rank is not None:
            ranked = ranked.where(F.col("rank") == rank)
    else:
        ranked = global_rank(s, score_order()).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select(
        "rank", "url", "score", stars(F.col("score")).alias("stars"),
        F.concat(F.col("score").cast("string"), F.lit("/10")).alias("score_text"),
        *[text.or_dash(c).alias(c) for c in ("title", "company", "location", "salary")],
        snippet(F.col("description")).alias("snippet")).orderBy("rank")


def export_rows(offers: DataFrame) -> DataFrame:
    """Rows of the ranking export, ranked, with ``-`` for absent text."""
    ranked = global_rank(scored(offers).drop("description", "stack"), score_order()).withColumn(
        "rank", F.col("rank").cast("int"))
    return ranked.select(
        "rank", "score", *[text.or_dash(c).alias(c)
                           for c in ("title", "company", "location", "salary", "url")])


def markdown_lines(export: DataFrame) -> DataFrame:
    """``(position, line)`` table lines; pipes in the four text fields become spaces."""
    cells = [F.col("score").cast("string")]
    cells += [F.translate(c, "|", " ") for c in ("title", "company", "location", "salary")]
    cells += [F.col("url")]
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    return export.select(F.col("rank").alias("position"), line.alias("line"))
