"""Market reports over all stored offers.

Every report reads the offers table once, derives its labels with built-in
expressions and aggregates with partial (map-side) aggregation, so the one
company or city that holds a large share of offers is pre-counted inside each
scan task before the shuffle.  Top-k lists use ``orderBy(...).limit(k)``,
which plans as ``TakeOrderedAndProject`` (a per-partition top-k, no global
sort), or a ranked window with a group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import dates, labels, salary, text
from jobsift.operators import enrich

MODES = ["remote", "hybrid", "onsite", "unspecified"]


def market_facts(offers: DataFrame) -> DataFrame:
    """Narrow per-offer projection that all market reports share."""
    sal = salary.salary_columns("salary")
    staged = offers.select(
        "url", "company", "stack",
        sal["salary_avg"].alias("salary_avg"), sal["unit"].alias("unit"),
        sal["currency"].alias("currency"),
        labels.city("location").alias("city"),
        labels.mode_text("location", "description").alias("_mode_t"),
        labels.level_text("title").alias("_level_t"))
    # Each stem test reads the staged lower-cased texts.
    return staged.select("url", "company", "stack", "salary_avg", "unit", "currency", "city",
                         labels.mode_of("_mode_t").alias("mode"),
                         labels.level_of("_level_t").alias("level"))


def _ranked(counts: DataFrame, key: str, k: int | None, order=None) -> DataFrame:
    order = order or [F.desc("n"), F.asc(key)]
    top = counts.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    # The window runs on at most k rows (after the limit).
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def market_totals(offers: DataFrame) -> DataFrame:
    f = market_facts(offers)
    return f.agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("salary_avg").alias("with_salary"),
        F.count_if(F.col("city") == "Remote").alias("remote"),
        F.avg("salary_avg").alias("avg_salary"))


def work_mode_split(offers: DataFrame) -> DataFrame:
    counts = market_facts(offers).groupBy("mode").agg(F.count(F.lit(1)).alias("n"))
    # The grand total is a window over the (at most four) grouped rows.
    return counts.select("mode", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def top_companies(offers: DataFrame, k: int = 10) -> DataFrame:
    counts = (offers.where(text.present("company"))
                    .groupBy("company").agg(F.count(F.lit(1)).alias("n")))
    return _ranked(counts, "company", k).select("rank", "company", "n")


def top_cities(offers: DataFrame, k: int = 10) -> DataFrame:
    counts = (market_facts(offers).where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("n")))
    return _ranked(counts, "city", k).select("rank", "city", "n")


def stack_items(df: DataFrame, *keep: str) -> DataFrame:
    """One row per stripped, non-blank stack item (duplicates kept)."""
    items = df.select(*keep, F.explode("stack").alias("raw"))
    return (items.select(*keep, text.strip("raw").alias("skill"))
                 .where(F.col("skill").isNotNull() & (F.col("skill") != "")))


def top_skills(offers: DataFrame, k: int = 10) -> DataFrame:
    counts = stack_items(offers).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, "skill", k).select("rank", "skill", "n")


def salary_by_skill(offers: DataFrame) -> DataFrame:
    """Pay per technology: for every stack item, currency and unit, the
    offers that list the item and state a salary figure, with the mean,
    least and greatest salary midpoint.

    An offer listing an item twice counts once.  Currencies and units are
    kept apart, so no mean mixes PLN with EUR or hourly with monthly pay.
    The explode and the count are partially aggregated per task, so an item
    that most offers list (a hot key) is pre-summed before the shuffle.
    """
    facts = market_facts(offers).where(F.col("salary_avg").isNotNull()
                                       & F.col("unit").isNotNull()
                                       & F.col("currency").isNotNull())
    items = facts.select("url", "currency", "unit", "salary_avg",
                         F.explode(F.array_distinct(F.transform("stack", text.strip)))
                         .alias("skill"))
    return (items.where(F.col("skill").isNotNull() & (F.col("skill") != ""))
            .groupBy("skill", "currency", "unit")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("salary_avg").alias("avg_salary"),
                 F.min("salary_avg").alias("min_salary"),
                 F.max("salary_avg").alias("max_salary")))


def _salary_by(facts: DataFrame, key: str, k: int | None) -> DataFrame:
    means = facts.groupBy(key).agg(F.avg("salary_avg").alias("avg_salary"),
                                   F.count(F.lit(1)).alias("n"))
    return _ranked(means, key, k, [F.desc("avg_salary"), F.asc(key)])


def salary_by_city(offers: DataFrame, k: int = 10) -> DataFrame:
    f = market_facts(offers).where(F.col("salary_avg").isNotNull()
                                   & F.col("city").isNotNull() & (F.col("city") != "Remote"))
    return _salary_by(f, "city", k).select("rank", "city", "avg_salary", "n")


def hourly_by_city(offers: DataFrame, k: int = 10) -> DataFrame:
    f = market_facts(offers).where(F.col("salary_avg").isNotNull() & (F.col("unit") == "HOUR")
                                   & F.col("city").isNotNull() & (F.col("city") != "Remote"))
    return _salary_by(f, "city", k).select("rank", "city", "avg_salary", "n")


def hourly_by_level(offers: DataFrame) -> DataFrame:
    f = market_facts(offers).where(F.col("salary_avg").isNotNull() & (F.col("unit") == "HOUR"))
    return (f.groupBy("level").agg(F.avg("salary_avg").alias("avg_salary"),
                                   F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("avg_salary"), F.asc("level")))


def salary_unit_share(offers: DataFrame) -> DataFrame:
    f = market_facts(offers).where(F.col("salary_avg").isNotNull() & F.col("unit").isNotNull())
    counts = f.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("unit", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def salary_histogram(offers: DataFrame, bins: int = 20, below: float = 1000.0) -> DataFrame:
    """Equal-width bins of non-zero salary midpoints under ``below``.

    The bounds are one aggregate job whose single row (two numbers) comes
    back to the driver and enters the counting job as literals, so the
    offers are scanned twice in all, with no cross join or global window.
    A single distinct value widens to +-0.5; the maximum falls into the last
    bin.  No qualifying value gives no bins.
    """
    vals = (market_facts(offers)
            .where(F.col("salary_avg").isNotNull() & (F.col("salary_avg") != 0)
                   & (F.col("salary_avg") < below))
            .select(F.col("salary_avg").alias("v")))
    found = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).first()
    if found.mn is None:
        lo_v = hi_v = None
    elif found.mn == found.mx:
        lo_v, hi_v = found.mn - 0.5, found.mx + 0.5
    else:
        lo_v, hi_v = found.mn, found.mx
    lo, hi = F.lit(lo_v).cast("double"), F.lit(hi_v).cast("double")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = offers.sparkSession
    grid = spark.range(1, bins + 1 if found.mn is not None else 1).select(
        F.col("id").cast("int").alias("bin"))
    # Both sides hold at most ``bins`` rows.
    return (grid.join(F.broadcast(counts), "bin", "left")
                .select("bin",
                        (lo + (F.col("bin") - 1) * width).alias("lo"),
                        (lo + F.col("bin") * width).alias("hi"),
                        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
                .orderBy("bin"))


def offers_by_month(offers: DataFrame) -> DataFrame:
    """Offers per month of posting and work mode, to see how the market
    moves: ``month`` is the first day of the UTC month of ``posted_at``
    parsed leniently (as in ``with_timestamps``); offers whose date does not
    parse share the null month.  One hash aggregate over a few hundred
    (month, mode) groups, partially aggregated per task.
    """
    staged = offers.select("posted_at", "location", "description")
    dated = enrich.with_work_mode(staged).withColumn(
        "month", F.to_date(F.date_trunc("month", dates.parse_iso("posted_at"))))
    return dated.groupBy("month", "mode").agg(F.count(F.lit(1)).alias("n"))


def top_skills_by_mode(offers: DataFrame, k: int = 5) -> DataFrame:
    f = market_facts(offers)
    counts = stack_items(f, "mode").groupBy("mode", "skill").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("mode").orderBy(F.desc("n"), F.asc("skill"))
    # row_number + filter plans a WindowGroupLimit, which keeps only k rows
    # per mode in each partition before the window's shuffle.
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("mode", "rank", "skill", "n"))


def salary_by_level_and_mode(offers: DataFrame) -> DataFrame:
    f = market_facts(offers).where(F.col("salary_avg").isNotNull() & (F.col("unit") == "MONTH"))
    return f.groupBy("level", "mode").agg(
        F.count(F.lit(1)).alias("n"), F.avg("salary_avg").alias("avg_salary"),
        F.min("salary_avg").alias("min_salary"), F.max("salary_avg").alias("max_salary"))


def summary_report(offers: DataFrame, k: int = 10) -> DataFrame:
    """Totals, mode split and the top-k companies, cities and skills as one
    long table ``(section, position, label, value)``.

    One scan and one aggregation: every offer emits a few tagged rows (one per
    section it contributes to, plus one per stack item), counted by
    ``(section, label)`` with map-side partial aggregation.  The totals are the
    single ``totals`` group; the top-k per section comes from a ranked window
    with a group limit.
    """
    f = market_facts(offers)

    def tag(section, label):
        return F.struct(F.lit(section).alias("section"), label.alias("label"))

    sections = F.array_compact(F.array(
        tag("totals", F.lit("")),
        tag("modes", F.col("mode")),
        F.when(text.present("company"), tag("companies", F.col("company"))),
        F.when(F.col("city").isNotNull(), tag("cities", F.col("city")))))
    skills = F.transform(F.coalesce("stack", F.array().cast("array<string>")),
                         lambda x: tag("skills", text.strip(x)))
    tagged = (f.select("salary_avg", (F.col("city") == "Remote").alias("is_remote"),
                       F.explode(F.concat(sections, skills)).alias("t"))
               .select("t.section", "t.label", "salary_avg", "is_remote")
               .where(F.col("label").isNotNull()
                      & ((F.col("section") != "skills") | (F.col("label") != ""))))
    agg = tagged.groupBy("section", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("salary_avg").alias("with_salary"),
        F.count_if("is_remote").alias("remote"),
        F.sum("salary_avg").alias("salary_sum"))
    # An aggregate without keys, so that a table without offers still has its totals.
    totals = agg.where(F.col("section") == "totals").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "with_salary", "remote")],
        F.try_divide(F.sum("salary_sum"), F.sum("with_salary")).alias("avg_salary"))
    avg_text = (F.when(F.col("avg_salary").isNull() | (F.col("avg_salary") == 0), F.lit("n/a"))
                 .otherwise(F.bround("avg_salary", 2).cast("decimal(38,2)").cast("string")))

    def row(position, label, value):
        return F.struct(F.lit(position).alias("position"), F.lit(label).alias("label"),
                        value.alias("value"))

    totals_long = totals.select(F.explode(F.array(
        row(1, "offers", F.col("n").cast("string")),
        row(2, "with_salary", F.col("with_salary").cast("string")),
        row(3, "remote", F.col("remote").cast("string")),
        row(4, "avg_salary", avg_text))).alias("r")
    ).select(F.lit("totals").alias("section"), "r.position", "r.label", "r.value")
    w = Window.partitionBy("section").orderBy(F.desc("n"), F.asc("label"))
    # There are three work modes, all of them listed; other sections are cut to k while they are ranked.
    place = F.row_number().over(w)
    modes = agg.where(F.col("section") == "modes").withColumn("position", place)
    longest = agg.where(~F.col("section").isin("totals", "modes")).withColumn("position", place).where(
        F.col("position") <= k)
    ranked = (modes.unionByName(longest).withColumn("position", F.col("position").cast("int"))
                 .select("section", "position", "label",
                         F.col("n").cast("string").alias("value")))
    return totals_long.unionByName(ranked)


def skill_gaps(offers: DataFrame) -> DataFrame:
    """Per skill that scored offers miss in the CV: how many miss it, their mean
    score, and how many offers list it in their stack.  Skills are compared
    stripped and in lower case, and count once per offer."""
    def skills(items: str, missing: bool) -> Column:
        named = F.transform(items, lambda s: F.lower(text.strip(s)))
        return F.transform(F.array_distinct(F.filter(named, lambda s: s != "")),
                           lambda s: F.struct(s.alias("skill"), F.lit(missing).alias("missing")))

    score = F.col("matching_score.score")
    gaps = F.when(score.isNotNull(), skills("matching_score.missing_skills", True))
    none = F.array().cast("array<struct<skill:string,missing:boolean>>")
    rows = offers.select(score.alias("score"), F.explode(F.concat(
        F.coalesce(gaps, none), F.coalesce(skills("stack", False), none))).alias("s"))
    return rows.groupBy("s.skill").agg(
        F.count_if("s.missing").alias("missing_in"),
        F.avg(F.when(F.col("s.missing"), F.col("score"))).alias("avg_score"),
        F.count_if(~F.col("s.missing")).alias("listed_in")).where("missing_in > 0")
