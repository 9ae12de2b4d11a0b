"""Keyword rules: drop classification, keyword tags, location eligibility and
scoring priority.

Vocabularies are configuration, not data: the ``rule_words`` table does not
grow with the offers.  ``RuleSet`` reads it once and compiles every list into
literal ``contains`` tests, so each rule is a plain Catalyst expression
evaluated in the scan's generated code; a list of more than a few hundred
words becomes an automaton instead.  No join between offers and words is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import keywords, labels, text

# Drop reasons checked against title and description only; every other drop
# rule reads the combined text of title, company, location and description.
TITLE_SCOPED_REASONS = ("level_senior",)
OUTSIDE_AREA_REASON = "location_outside_tricity"
NO_CITY_RANK = 6


@dataclass(frozen=True)
class RuleSet:
    """Ordered drop rules and the word lists the labels use."""

    drop_rules: list[tuple[str, list[str]]]
    lists: dict[str, list[str]] = field(default_factory=dict)
    positions: dict[str, list[int]] = field(default_factory=dict)

    def words(self, name: str) -> list[str]:
        return self.lists.get(name, [])

    def reasons(self) -> list[str]:
        """Every drop reason, in the order in which they are checked."""
        return [*(name for name, _ in self.drop_rules), OUTSIDE_AREA_REASON]

    def groups(self, names: list[tuple[str, str]],
               defaults: list[tuple[str, list[str]]]) -> list[tuple[str, list[str]]]:
        """``(label, words)`` groups from the lists named per label, in the
        given order; a label whose list is absent keeps its default words."""
        fallback = dict(defaults)
        return [(label, self.words(list_name) or fallback.get(label, []))
                for label, list_name in names]

    def mode_groups(self) -> list[tuple[str, list[str]]]:
        """Work-mode stems from the ``mode_*`` lists (remote, hybrid, onsite)."""
        return self.groups([("remote", "mode_remote"), ("hybrid", "mode_hybrid"),
                            ("onsite", "mode_onsite")], labels.MODE_GROUPS)

    def level_groups(self) -> list[tuple[str, list[str]]]:
        """Seniority stems from the ``level_*_stems`` lists (junior, mid, senior)."""
        return self.groups([("junior", "level_junior_stems"), ("mid", "level_mid_stems"),
                            ("senior", "level_senior_stems")], labels.LEVEL_GROUPS)

    def ranked(self, name: str) -> list[tuple[int, str]]:
        """``(position, word)`` pairs of a list, positions as stored."""
        words = self.words(name)
        return list(zip(self.positions.get(name, range(len(words))), words))

    @classmethod
    def from_table(cls, rule_words: DataFrame) -> "RuleSet":
        """Build the rule set from a ``(list_name, rule_order, position, word)`` table.

        The table is configuration and is read to the driver once, to compile
        expressions and automata.
        """
        rows = (rule_words.select("list_name", "rule_order", "position", "word")
                .dropDuplicates(["list_name", "position"]).collect())
        lists: dict[str, list[tuple[int, str]]] = {}
        orders: dict[str, int] = {}
        for r in rows:
            if r.list_name is None or r.word is None:
                continue
            lists.setdefault(r.list_name, []).append((r.position if r.position is not None else 0,
                                                      r.word))
            if r.rule_order is not None:
                orders[r.list_name] = r.rule_order
        ordered = {k: [w for _, w in sorted(v)] for k, v in lists.items()}
        positions = {k: [p for p, _ in sorted(v)] for k, v in lists.items()}
        drop_rules = [(name, ordered[name]) for name in sorted(orders, key=orders.get)]
        return cls(drop_rules=drop_rules, lists=ordered, positions=positions)


def _normalised_texts(url="url", title="title", company="company", location="location",
                      description="description") -> dict[str, Column]:
    """Normalised title (the URL when the title is empty), description and the
    combined text the rules read."""
    t_raw = text.col_(title)
    t = F.when(text.is_empty(t_raw), text.norm(url)).otherwise(text.norm(t_raw))
    d = text.norm(description)
    c = text.norm(F.concat_ws(" ", t, text.norm(company), text.norm(location), d))
    return {"_rule_t": t, "_rule_d": d, "_rule_c": c}


def outside_area(rules: RuleSet, c: Column) -> Column:
    """Whether an offer with the combined text ``c`` needs presence in a city that isn't allowed."""
    return (~text.contains_any(c, rules.words("remote_words"))
            & (text.contains_any(c, rules.words("hybrid_words"))
               | text.contains_any(c, rules.words("onsite_words")))
            & ~text.contains_any(c, rules.words("allowed_cities")))


def _reason_over(rules: RuleSet, t: Column, d: Column, c: Column) -> Column:
    """First firing drop reason over already normalised texts (null = kept)."""
    reason = None
    for name, words in rules.drop_rules:
        fired = (text.contains_any(t, words) | text.contains_any(d, words)
                 if name in TITLE_SCOPED_REASONS else text.contains_any(c, words))
        reason = F.when(fired, F.lit(name)) if reason is None else reason.when(fired, F.lit(name))
    outside = outside_area(rules, c)
    reason = (F.when(outside, F.lit(OUTSIDE_AREA_REASON)) if reason is None
              else reason.when(outside, F.lit(OUTSIDE_AREA_REASON)))
    return reason.otherwise(F.lit(None).cast("string"))


def with_drop_reason(df: DataFrame, rules: RuleSet, out: str = "reason", url="url",
                     title="title", company="company", location="location",
                     description="description") -> DataFrame:
    """Add ``out``: the first firing drop reason (null = kept).

    The texts are normalised once in their own projection and every keyword
    test reads those columns; Catalyst keeps the projections apart because
    the normalised texts are costly and read many times, so each text is
    lower-cased and collapsed once per row, not once per keyword.
    """
    norm = _normalised_texts(url, title, company, location, description)
    staged = df.withColumns({k: norm[k] for k in ("_rule_t", "_rule_d")})
    staged = staged.withColumn("_rule_c", text.collapse(F.concat_ws(
        " ", F.col("_rule_t"), text.norm(company), text.norm(location), F.col("_rule_d"))))
    reason = _reason_over(rules, F.col("_rule_t"), F.col("_rule_d"), F.col("_rule_c"))
    return staged.withColumn(out, reason).drop("_rule_t", "_rule_d", "_rule_c")


def classify(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Adds ``drop`` and ``reason``; rows and other columns are unchanged."""
    return with_drop_reason(df, rules).withColumn("drop", F.col("reason").isNotNull())


def word_effects(offers: DataFrame, rules: RuleSet) -> DataFrame:
    """What each word of the drop rules does: one row per list and distinct word.

    ``hits``: offers in whose texts it occurs; ``inside_only``: those where it only occurs inside longer
    words; ``rescued``: those that nothing but this word drops, with their mean score.
    """
    norm = _normalised_texts()
    texts = offers.select(F.col("matching_score.score").alias("score"), norm["_rule_c"].alias("c"),
                          # No word holds the separator, so none is found across the two texts.
                          F.concat_ws("\0", norm["_rule_t"], norm["_rule_d"]).alias("td"))
    found = texts.select("score", outside_area(rules, F.col("c")).alias("outside"), *[
        keywords.words_found(F.col("td" if name in TITLE_SCOPED_REASONS else "c"), words).alias(name)
        for name, words in rules.drop_rules])

    def of_list(name: str) -> Column:
        return F.transform(name, lambda x: F.struct(
            F.lit(name).alias("list_name"), x["word"].alias("word"), x["alone"].alias("alone")))

    hits = F.concat(F.array().cast("array<struct<list_name:string,word:string,alone:boolean>>"),
                    *[of_list(name) for name, _ in rules.drop_rules])
    found = found.select("score", "outside", hits.alias("hits"))
    rescued = ~F.col("outside") & (F.size("hits") == 1)
    counts = found.select("score", rescued.alias("rescued"), F.explode("hits").alias("h")).groupBy(
        "h.list_name", "h.word").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(~F.col("h.alone")).alias("inside_only"),
        F.count_if("rescued").alias("rescued"), F.avg(F.when(F.col("rescued"), F.col("score"))).alias("avg_score"))
    listed = [(name, word) for name, words in rules.drop_rules for word in dict.fromkeys(words)]
    vocabulary = offers.sparkSession.createDataFrame(listed, "list_name string, word string")
    return vocabulary.join(counts, ["list_name", "word"], "left").select(
        "list_name", "word", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("hits", "inside_only", "rescued")],
        "avg_score")


def tag_text() -> Column:
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("title", "company", "location", "description")]
    return text.norm(F.concat_ws(" ", *parts))


def tag_keywords(df: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per (offer, list): does the normalised text contain a word of the list."""
    names = sorted(rules.lists)
    t = tag_text()
    flags = F.array(*[F.struct(F.lit(n).alias("list_name"),
                               text.contains_any(F.col("_t"), rules.words(n)).alias("hit"))
                      for n in names])
    return (df.select("url", t.alias("_t"))
              .select("url", F.explode(flags).alias("f"))
              .select("url", "f.list_name", "f.hit"))


def with_eligible(df: DataFrame, rules: RuleSet, out: str = "eligible") -> DataFrame:
    """Add ``out``: location or description allows remote or hybrid work or
    names an allowed city.  The text is normalised once, in its own
    projection, and every keyword test reads that column."""
    staged = df.withColumn("_elig_t", F.concat_ws(" ", text.norm("location"),
                                                  text.norm("description")))
    words = rules.words("remote_words") + rules.words("hybrid_words") + rules.words("allowed_cities")
    # Callers filter on this flag, and a pushed-down filter inlines the
    # staged text; the one-pass regex reads it once.
    return staged.withColumn(out, text.contains_any_once(F.col("_elig_t"), words)).drop("_elig_t")


def location_eligible(df: DataFrame, rules: RuleSet) -> DataFrame:
    return with_eligible(df, rules, "_eligible").where("_eligible").drop("_eligible")


def with_priority(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``topic_match`` and ``city_rank`` (smallest matching rank, else 6)."""
    stack_text = text.norm(F.array_join(F.coalesce(F.col("stack"), F.array().cast("array<string>")), " "))
    staged = df.withColumns({
        "_topic_t": F.concat_ws(" ", text.norm("title"), text.norm("description"), stack_text),
        "_loc_t": text.norm("location")})
    loc = F.col("_loc_t")
    rank = F.lit(NO_CITY_RANK)
    # Positions are the ranks; check from the largest so the smallest wins.
    ranked = sorted(rules.ranked("city_rank"), reverse=True)
    if len(ranked) > keywords.MANY_WORDS:
        rank = F.coalesce(keywords.least_match(loc, [(word, pos) for pos, word in ranked]), rank)
    else:
        for pos, word in ranked:
            rank = F.when(loc.contains(F.lit(word)), F.lit(pos)).otherwise(rank)
    return staged.withColumns({
        "topic_match": text.contains_any(F.col("_topic_t"), rules.words("topic_words")),
        "city_rank": rank.cast("int")}).drop("_topic_t", "_loc_t")


# Description of at most this many ASCII whitespace characters counts as missing.
BLANK_DESCRIPTION = r"^[ \t\n\x0B\f\r]{0,20}\z"


def incomplete_scored(offers: DataFrame, limit: int | None = 20) -> DataFrame:
    """Scored offers whose title, company, location, salary or description is
    null or empty, or whose description is 0-20 whitespace characters."""
    missing = F.lit(False)
    for c in ("title", "company", "location", "salary", "description"):
        missing = missing | text.is_empty(c)
    missing = missing | F.col("description").rlike(BLANK_DESCRIPTION)
    out = offers.where(F.col("matching_score.score").isNotNull() & missing)
    return out.orderBy("url").limit(limit) if limit else out
