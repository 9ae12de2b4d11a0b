"""How close offers are to a CV: cosine of term weights.

A term weighs more the fewer offers contain it.  The weights of all offers meet those of the
CV in a join on the term, so only shared terms are multiplied and no text leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.similar_texts import terms
from jobsift.operators.spreading import parse_width
from jobsift.sinks.files import snapshot

# Offers whose terms one task counts, so that its memory doesn't grow with their number.
OFFERS_PER_TASK = 4_000
# Terms of more than one in so many offers are common: at most so many times the mean number of terms in an offer.
COMMON = 200


def _counted(texts: DataFrame, key: str, text) -> DataFrame:
    """How often each text has each of its terms."""
    return texts.select(key, F.explode(terms(text)).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))


def _with_spread(counted: DataFrame, spread: DataFrame, total: int) -> DataFrame:
    """``counted`` with the number of ``offers`` that contain each term.

    Common terms would bring most rows together in a few tasks; they are few, so their numbers are
    broadcast.  Only the rows of rare terms are exchanged."""
    is_common = F.col("offers") > total / COMMON
    met = counted.join(F.broadcast(spread.where(is_common)), "term", "left")
    rare = met.where("offers is null").drop("offers").join(spread.where(~is_common), "term")
    return met.where("offers is not null").unionByName(rare)


def cv_similarity(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """``profile_id, url, similarity`` for every profile and offer, from 0 to 1.

    An offer's text is its title, stack and description.  A term counts as often as it occurs, times
    ``ln((N + 1) / (d + 1))`` for N offers of which d contain it.  Texts without weight are 0 close.
    """
    text = F.concat_ws(" ", "title", F.array_join("stack", " "), "description")
    total = offers.count()
    # The texts are dealt by url, so their terms are counted where they lie.
    tasks = max(parse_width(offers.sparkSession), total // OFFERS_PER_TASK)
    texts = offers.select("url", text.alias("text")).repartition(tasks, "url")
    counted = snapshot(_counted(texts, "url", F.col("text")), "offer_terms")
    weight = F.col("n") * F.log((total + 1) / (F.coalesce("offers", F.lit(0)) + 1))
    spread = snapshot(counted.groupBy("term").agg(F.count("*").alias("offers")), "term_spread")
    of_offers = _with_spread(counted, spread, total).select("url", "term", weight.alias("weight")).where("weight > 0")
    of_profiles = _counted(profiles, "profile_id", F.col("text")).join(spread, "term", "left").select(
        "profile_id", "term", weight.alias("cv_weight"))
    of_profiles = snapshot(of_profiles, "cv_terms")

    length = lambda w: F.sqrt(F.sum(F.col(w) * F.col(w)))
    lengths = of_offers.groupBy("url").agg(length("weight").alias("length"))
    shared = of_offers.join(of_profiles, "term").groupBy("profile_id", "url").agg(
        F.sum(F.col("weight") * F.col("cv_weight")).alias("product"))
    cv_lengths = of_profiles.groupBy("profile_id").agg(length("cv_weight").alias("cv_length"))
    close = shared.join(lengths, "url").join(cv_lengths, "profile_id").select(
        "profile_id", "url", F.least(F.col("product") / (F.col("length") * F.col("cv_length")), F.lit(1.0)).alias("similarity"))
    # Profiles are few; each is listed with every offer, also those it shares no term with.
    every = offers.select("url", F.explode(profiles.agg(F.collect_set("profile_id")).scalar()).alias("profile_id"))
    return every.join(close, ["profile_id", "url"], "left").select(
        "profile_id", "url", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
