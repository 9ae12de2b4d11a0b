"""Personal data in whole texts: formats, and what stands in the same places as they do.

Addresses, card numbers and phone numbers that have a strict format are found by
pattern and checked (octets, check digits, number of digits).  They seed a bootstrap:
the words before them become contexts, and contexts and the values seen in them form a
graph.  A context is trusted for a kind of data when it is followed by many different
values and nearly all of them are known to be of that kind; values in a trusted
context become known themselves and may win further contexts in the next round, until
a round finds no new value.
Trusted contexts then mark values that no format describes, such as a phone number
without its country code.

Everything is built from SQL functions.  A match's place is the length of the text
split off before it, so both come from the same pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repetitions are possessive where nothing follows them: the same matches, without keeping a way
# back for every repeated character of a long text.  A match can only begin where its first run of
# characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# Other runs of digits that may be personal numbers, if what stands before them says so.
NUMBER = r"(?<![0-9A-Za-z_.,+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z_])"
SHARES = 64
CONTEXT = r"(\S+\s+\S+)[\s\"'(]*$"

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
FOUND = "struct<start:int,end:int,value:string,context:string>"


def _placed(values: Column, gaps: Column) -> Column:
    """Each value with its place in the text and the two words before it."""
    start = lambda done, x: done["at"] + F.length(x["gap"])
    context = lambda gap: F.regexp_replace(F.lower(F.regexp_extract(F.right(gap, F.lit(80)), CONTEXT, 1)), r"\s+", " ")
    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{FOUND}>").alias("found")),
        lambda done, x: F.struct(
            (start(done, x) + F.length(x["value"])).alias("at"),
            F.concat(done["found"], F.array(F.struct(
                start(done, x).alias("start"), (start(done, x) + F.length(x["value"])).alias("end"),
                x["value"].alias("value"), context(x["gap"]).alias("context")))).alias("found")),
        lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts twice."""
    digits = F.reverse(_digits(value))
    at = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + F.when(
        i % 2 == 1, at(i)).otherwise(2 * at(i) - F.when(at(i) > 4, 9).otherwise(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(value)).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _located(docs: DataFrame, text: str, to: str) -> DataFrame:
    """Adds the struct column ``to`` with an array of matches for every kind, and one of other numbers."""
    content = F.coalesce(F.col(text), F.lit(""))
    digit = content.rlike("[0-9]")
    wanted = {**PATTERNS, "number": NUMBER}
    only_if = {"email": F.contains(content, F.lit("@")), "phone": F.contains(content, F.lit("+"))}
    values = F.struct(*[F.when(only_if.get(k, digit), F.regexp_extract_all(content, F.lit(p), F.lit(0))).alias(k)
                        for k, p in wanted.items()])
    docs = docs.withColumn(to, values)
    found = []
    for kind, pattern in wanted.items():
        own = F.col(to)[kind]
        placed = F.when(F.size(own) > 0, _placed(own, F.split(content, pattern, -1)))
        if kind in PATTERNS:
            placed = F.filter(placed, lambda x: _valid(kind, x["value"]))
        found.append(F.coalesce(placed, F.array().cast(f"array<{FOUND}>")).alias(kind))
    docs = docs.withColumn(to, F.struct(*found))
    # Numbers inside what has a format are no others.
    taken = F.concat(*[F.col(to)[k] for k in KINDS])
    free = F.filter(F.col(to)["number"], lambda n: ~F.exists(
        taken, lambda x: (x["start"] < n["end"]) & (n["start"] < x["end"])))
    return docs.withColumn(to, F.col(to).withField("number", free))


def learn_contexts(docs: DataFrame, text: str = "text", least_values: int = 5,
                   least_share: float = 0.8) -> DataFrame:
    """Trusted contexts as (context, kind): the two words before a value, in lower case.

    A context needs ``least_values`` different known values of one kind, which are at least
    ``least_share`` of all values seen in it; copies of a text add nothing.
    """
    found = _located(docs.select(F.col(text).alias("text")), "text", "found")
    seen = found.select(F.inline(F.concat(*[F.transform(
        F.col("found")[k], lambda x: F.struct(x["context"].alias("context"), x["value"].alias("value"),
                                                   F.lit(k).alias("kind"))) for k in (*KINDS, "number")])))
    seen = seen.where("context <> ''").distinct().checkpoint()
    known = seen.where("kind <> 'number'").select("value", "kind").distinct()
    while True:
        # One edge of the graph for each context and value; the value's kind if it is known.
        edges = seen.select("context", "value").join(known.withColumnRenamed("kind", "known"), "value", "left")
        of_kind = edges.groupBy("context", "known").agg(F.count_distinct("value").alias("n"))
        best = of_kind.groupBy("context").agg(
            F.sum("n").alias("all"), F.max(F.when(F.col("known").isNotNull(), F.struct("n", "known"))).alias("best"))
        trusted = best.where((F.col("best.n") >= least_values) & (F.col("best.n") >= least_share * F.col("all"))) \
            .select("context", F.col("best.known").alias("kind")).checkpoint()
        new = seen.where("kind = 'number'").select("context", "value").join(trusted, "context") \
            .select("value", "kind").distinct().join(known, "value", "left_anti").checkpoint()
        if new.isEmpty():
            return trusted
        known = known.unionAll(new.groupBy("value").agg(F.min("kind").alias("kind")))


def find(docs: DataFrame, contexts: DataFrame | None = None, text: str = "text", to: str = "personal") -> DataFrame:
    """Add the struct column ``to`` with two arrays of (start, rank, end, kind), in order of start and
    kind: ``formats``, what has a strict format, and ``spans``, which also has what ``contexts`` mark.

    Places count characters from 0, the end is exclusive.  Kinds are email, ip, card and phone, and
    matches of one kind do not overlap.  Null and empty texts have none.
    """
    if contexts is None:
        return _with_spans(_located(docs, text, to), to)
    # Only texts with other numbers are joined with the contexts.
    numbered = F.coalesce(F.col(text), F.lit("")).rlike(NUMBER)
    found = _with_kinds(_located(docs.where(numbered), text, to), contexts, to)
    return _with_spans(_located(docs.where(~numbered), text, to), to).unionByName(
        _with_spans(found, to, F.col(f"{to}_kinds")).select(*docs.columns, to))


def _with_kinds(found: DataFrame, contexts: DataFrame, to: str) -> DataFrame:
    """Adds a map from the trusted ones among the contexts of a text's other numbers to their kinds.
    Texts with the same contexts share it, so each list of contexts is looked up once; many texts
    with one list are dealt over ``SHARES`` tasks."""
    own, kinds, share = f"{to}_contexts", f"{to}_kinds", f"{to}_share"
    found = found.withColumn(own, F.array_sort(F.array_distinct(F.transform(F.col(to)["number"], lambda x: x["context"]))))
    lists = found.select(own).distinct().select(own, F.explode(own).alias("context"))
    trusted = lists.join(contexts, "context").groupBy(own).agg(
        F.map_from_entries(F.collect_list(F.struct("context", "kind"))).alias(kinds))
    trusted = trusted.withColumn(share, F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return found.withColumn(share, (F.monotonically_increasing_id() % SHARES).cast("int")).join(trusted, [own, share], "left")


def _with_spans(docs: DataFrame, to: str, kinds: Column | None = None) -> DataFrame:
    """Turns the matches in ``to`` into its spans, with the other numbers whose context has a kind."""
    span = lambda x, kind, rank: F.struct(x["start"].alias("start"), rank.alias("rank"), x["end"].alias("end"),
                                          kind.alias("kind"))
    base = F.array_sort(F.concat(*[F.transform(F.col(to)[k], lambda x: span(x, F.lit(k), F.lit(i)))
                                   for i, k in enumerate(KINDS)]))
    more = F.array().cast(f"array<{SPAN}>")
    if kinds is not None:
        kind_of = lambda x: F.try_element_at(kinds, x["context"])
        more = F.coalesce(F.transform(
            F.filter(F.col(to)["number"], lambda x: kind_of(x).isNotNull()),
            lambda x: span(x, kind_of(x), F.array_position(F.lit(KINDS), kind_of(x)).cast("int") - 1)), more)
    docs = docs.withColumn(to, F.struct(base.alias("formats"), more.alias("more")))
    return docs.withColumn(to, F.struct(F.col(to)["formats"].alias("formats"), F.array_sort(
        F.concat(F.col(to)["formats"], F.col(to)["more"])).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans, the
    part that follows an earlier one."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, x: F.when(x["end"] <= done["at"], done).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(done["out"], F.substring(text, done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0))),
                     F.lit("<"), x["kind"], F.lit(">")).alias("out"))),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
