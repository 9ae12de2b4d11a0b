"""Groups of nearly equal texts: an exact set-similarity join.

A text is the set of its phrases.  Two sets can only be alike if they share one of their
rarest phrases (the prefix filter) and are of similar size (the length filter), so texts
meet only under the rare phrases of each.  Phrases of one text alone never bring two
together and are not even exchanged.

A job posted thousands of times with small changes would still make all of its pairs meet.
So under every phrase the texts are first compared with one of them, its leader, which joins
most of such a group; afterwards only texts that are not yet in one group are compared with
each other.  Every pair that could link two groups is compared, so the groups are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.components import components
from jobsift.sinks.files import snapshot


def terms(text: Column) -> Column:
    """The longest runs of Unicode letters and digits, lower-cased, in their order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _phrases(words: str, n: int) -> Column:
    """Hashes of the distinct sequences of ``n`` entries of the array column ``words``."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.array_distinct(F.transform(starts, lambda word, i: F.xxhash64(
        word, *[F.get(F.col(words), i + k) for k in range(1, n)])))


def _enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` are alike with ``shared`` members in common."""
    return 100 * shared >= percent * (a + b - shared)


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(set, n, phrase): under which phrases each set must meet all that are alike to it."""
    phrases = sets.select("set", "n", F.explode("phrases").alias("phrase"))
    shared = phrases.groupBy("phrase").count().where("count > 1")
    ranked = phrases.join(shared, "phrase").groupBy("set", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "phrase")))["phrase"].alias("shared"))
    # Two sets that share too few phrases to be alike differ in all of this many rarest ones.
    prefix = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    own = F.col("n") - F.size("shared")         # phrases of no other set come first
    return ranked.select("set", "n", F.explode(F.slice("shared", F.lit(1), F.greatest(prefix - own, F.lit(0)).cast("int"))).alias("phrase"))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike."""
    of = lambda side: sets.select(F.col("set").alias(side), F.col("phrases").alias(f"phrases_{side}"), F.col("n").alias(f"n_{side}"))
    compared = pairs.distinct().join(of("a"), "a").join(of("b"), "b")
    shared = F.size(F.array_intersect("phrases_a", "phrases_b"))
    return compared.where(_enough(shared, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def similar_groups(texts: DataFrame, key: str, text: str, percent: int = 80, phrase_words: int = 3) -> DataFrame:
    """``key, group, group_size`` of every row: ``group`` is the least key of the texts that it is
    linked with.

    Texts are linked if they have ``percent`` of their different phrases in common, a phrase being
    ``phrase_words`` words in a row (:func:`terms`); groups are closed over chains of links.  A null
    text, or one with fewer words, is linked with none.
    """
    words = texts.select(F.col(key).alias("key"), terms(F.col(text)).alias("words"))
    phrases = words.select("key", _phrases("words", phrase_words).alias("phrases"))
    rows = snapshot(phrases.select("key", F.size("phrases").alias("n"), "phrases",
                                   F.xxhash64(F.array_sort("phrases")).alias("set")), "phrases")
    usable = F.coalesce(F.col("n"), F.lit(0)) > 0
    sets = snapshot(rows.where(usable).select("set", "n", "phrases").dropDuplicates(["set"]), "phrase_sets")
    met = snapshot(_prefixes(sets, percent), "phrase_prefixes")
    fits = _enough(F.least("n", "n_other"), F.col("n"), F.col("n_other"), percent)

    leaders = met.groupBy("phrase").agg(F.min(F.struct("set", "n")).alias("leader")).select(
        "phrase", F.col("leader.set").alias("other"), F.col("leader.n").alias("n_other"))
    pairs = met.join(leaders, "phrase").where(fits & (F.col("set") != F.col("other")))
    links = snapshot(_alike(pairs.select(F.col("set").alias("a"), F.col("other").alias("b")), sets, percent), "phrase_links")

    # What a phrase still holds apart: those outside its largest group meet all of the others.
    groups = components(links)
    met = met.join(groups, met["set"] == groups["node"], "left").select("phrase", "set", "n", F.coalesce("root", "set").alias("root"))
    largest = met.groupBy("phrase", "root").count().groupBy("phrase").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    apart = met.join(largest, "phrase").select("phrase", "set", "n", "root", (F.col("root") != F.col("main")).alias("is_apart"))
    other = apart.select("phrase", F.col("set").alias("other"), F.col("n").alias("n_other"), F.col("root").alias("root_other"),
                         F.col("is_apart").alias("other_apart"))
    pairs = apart.where("is_apart").join(other, "phrase").where(
        fits & (F.col("root") != F.col("root_other")) & (~F.col("other_apart") | (F.col("set") < F.col("other"))))
    more = _alike(pairs.select(F.col("set").alias("a"), F.col("other").alias("b")), sets, percent)

    groups = components(links.unionAll(more))
    rows = rows.select("key", usable.alias("usable"), "set").join(groups, F.col("set") == F.col("node"), "left")
    # Rows without phrases are groups of their own.
    rows = rows.select("key", F.when(F.col("usable"), F.coalesce("root", "set")).alias("root"))
    sizes = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("group"), F.count("*").alias("group_size"))
    return rows.join(sizes, "root", "left").select(
        "key", F.coalesce("group", "key").alias("group"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
