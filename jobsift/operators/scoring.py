"""Model scoring: prompts, model calls, reply parsing and score merges."""

from __future__ import annotations

import json
import math
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import schemas
from jobsift.operators.ranking import global_rank
from jobsift.sinks.runlog import RunLog

# Filled with title, company, stack, description and CV, in this order.
PROMPT_TEMPLATE = """\
You screen job offers for one candidate. First the offer, then the candidate's CV.

# %s
Employer: %s
Technologies: %s

%s

# Candidate
%s

# Answer
One JSON object and nothing else, with these keys:
- score: 1 (no fit) to 10 (could start tomorrow), a whole number
- justification: what decided the score, in one sentence
- missing_skills: a list of what the offer asks for and the CV does not show
"""

REPLY_SCHEMA = T.StructType([
    T.StructField("score", T.IntegerType()),
    T.StructField("justification", T.StringType()),
    T.StructField("missing_skills", T.ArrayType(T.StringType())),
])


def profile_text(profile: DataFrame) -> Column:
    """The CV text as a scalar subquery; a CV in several rows is joined in the order of their ids."""
    parts = F.array_sort(F.collect_list(F.struct("profile_id", "text")))
    return profile.agg(F.array_join(parts["text"], "\n\n")).scalar()


def build_prompts(candidates: DataFrame, cv_text: Column,
                  template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per candidate; null fields read as empty text."""
    def blank(c):
        return F.coalesce(F.col(c), F.lit(""))

    stack = F.coalesce(F.array_join("stack", ", "), F.lit(""))
    prompt = F.format_string(template, blank("title"), blank("company"), stack, blank("description"),
                             F.coalesce(cv_text, F.lit("")))
    return candidates.select("url", prompt.alias("prompt"))


# ---------------------------------------------------------------- replies

def _json_object(reply: str | None):
    """The JSON object of the whole reply, else of its first-'{'-to-last-'}' span."""
    if reply is None:
        return None
    for candidate in (reply, _brace_span(reply)):
        if candidate is None:
            continue
        try:
            value = json.loads(candidate)
        except (ValueError, RecursionError):
            continue
        if isinstance(value, dict):
            return value
    return None


def _brace_span(reply: str) -> str | None:
    start, end = reply.find("{"), reply.rfind("}")
    return reply[start:end + 1] if 0 <= start < end else None


_INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _score(value) -> int | None:
    """Integer score truncated toward zero; None when unusable."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        num = value
    elif isinstance(value, str):
        try:
            num = float(value.strip())
        except ValueError:
            return None
    else:
        return None
    if isinstance(num, float) and not math.isfinite(num):
        return None
    out = int(num)
    return out if _INT32[0] <= out <= _INT32[1] else None


def _as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


def parse_reply(reply: str | None) -> dict | None:
    """Score record of one raw reply, or None when it is unusable."""
    obj = _json_object(reply)
    if not obj:
        return None
    score = _score(obj["score"]) if "score" in obj else 0
    if score is None:
        return None
    skills = obj.get("missing_skills", [])
    if isinstance(skills, str):
        skills = [skills]
    elif isinstance(skills, list):
        skills = [_as_text(s) for s in skills]
    elif skills is not None:
        skills = [_as_text(skills)]
    return {"score": score, "justification": _as_text(obj.get("justification", "")),
            "missing_skills": skills}


# Categories of a raw reply, from failed call to usable score.
REPLY_CATEGORIES = ["quota_error", "timeout_error", "other_error", "empty", "no_json",
                    "empty_object", "bad_score", "usable"]


def reply_category(reply: str | None, model_error: str | None) -> str:
    """Why a reply can or cannot be used: the call failed (quota, timeout or
    another error), it is empty, holds no JSON object, an empty object or an
    unusable score, or it is usable."""
    if reply is None or not reply.strip():
        if model_error:
            low = model_error.lower()
            if "quota" in low or "429" in low or "rate limit" in low:
                return "quota_error"
            if "timeout" in low or "timed out" in low:
                return "timeout_error"
            return "other_error"
        return "empty"
    obj = _json_object(reply)
    if obj is None:
        return "no_json"
    if not obj:
        return "empty_object"
    return "usable" if parse_reply(reply) is not None else "bad_score"


@F.pandas_udf(T.StringType())
def _reply_categories(replies: pd.Series, errors: pd.Series) -> pd.Series:
    return pd.Series([reply_category(r, e) for r, e in zip(replies, errors)])


def reply_quality(replies: DataFrame) -> DataFrame:
    """``(category, n, share, out_of_range)`` over all replies: how many
    replies fall in each :data:`REPLY_CATEGORIES` class, their share, and
    for usable ones how many scores lie outside 1 to 10.  The category is an
    Arrow-batched pandas UDF over the two text columns; the counts are a
    partially aggregated ``groupBy`` of at most eight groups."""
    parsed = replies.select(_reply_categories("reply", "model_error").alias("category"),
                            F.when(F.col("reply").isNotNull(),
                                   _parse_replies("reply")).alias("p"))
    counts = parsed.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("category") == "usable")
                   & ~F.col("p.score").between(1, 10)).alias("out_of_range"))
    # The grand total is a window over the (at most eight) grouped rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("category", "n", (F.col("n") / total).alias("share"), "out_of_range")


@F.pandas_udf(REPLY_SCHEMA)
def _parse_replies(replies: pd.Series) -> pd.DataFrame:
    parsed = [parse_reply(r) for r in replies]
    return pd.DataFrame({
        "score": pd.array([p["score"] if p else None for p in parsed], dtype="Int32"),
        "justification": [p["justification"] if p else None for p in parsed],
        "missing_skills": [p["missing_skills"] if p else None for p in parsed],
    })


def parse_replies(replies: DataFrame, model: str, now) -> DataFrame:
    """Usable replies as ``(url, score, justification, missing_skills, model,
    scored_at, replied_at)``; duplicates of a URL all stay.

    Parsing follows Python's JSON rules exactly (strict, no trailing text), so
    it runs as an Arrow-batched pandas UDF over the reply column only.  It is
    declared nondeterministic so that the filter below does not parse again.
    """
    parsed = replies.select("url", "replied_at",
                            _parse_replies.asNondeterministic()("reply").alias("p"))
    return (parsed.where(F.col("p.score").isNotNull())
                  .select("url", "p.score", "p.justification", "p.missing_skills",
                          F.lit(model).alias("model"), F.lit(now).cast("timestamp").alias("scored_at"),
                          "replied_at"))


def latest_scores(parsed: DataFrame) -> DataFrame:
    """Per url the reply with the latest ``replied_at``; ties by greater score,
    then greater justification.  ``max_by`` aggregates partially before the
    shuffle, so a URL answered many times costs one row per task."""
    record = F.struct("score", "justification", "missing_skills", "model", "scored_at")
    key = F.struct("replied_at", "score", "justification")
    return (parsed.groupBy("url").agg(F.max_by(record, key).alias("new_score")))


def merge_scores(offers: DataFrame, winners: DataFrame) -> DataFrame:
    """Set ``matching_score`` where a usable reply exists; other offers keep theirs."""
    joined = offers.join(winners, "url", "left")
    merged = F.when(F.col("new_score").isNotNull(),
                    F.col("new_score").cast(schemas.MATCHING_SCORE)).otherwise(F.col("matching_score"))
    return joined.withColumn("matching_score", merged).select(*schemas.OFFER_COLUMNS)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Per url the latest decision; on a tie a true decision wins."""
    key = F.struct("decided_at", F.coalesce(F.col("skip").cast("int"), F.lit(-1)))
    return decisions.groupBy("url").agg(F.max_by("skip", key).alias("decided_skip"))


def apply_skips(offers: DataFrame, decisions: DataFrame) -> DataFrame:
    joined = offers.join(latest_decisions(decisions), "url", "left")
    skip = F.coalesce(F.col("decided_skip"), F.lit(False))
    return (joined.withColumns({
        "skip_scoring": F.when(skip, F.lit(True)).otherwise(F.col("skip_scoring")),
        "skip_reason": F.when(skip, F.lit("user_skip")).otherwise(F.col("skip_reason"))})
        .select(*schemas.OFFER_COLUMNS))


# A description of up to 20 ASCII whitespace characters (or none) is missing.
BLANK_DESCRIPTION = r"^[ \t\n\x0B\f\r]{0,20}\z"


def stale_score(null_is_missing: bool = False) -> Column:
    stale = (F.col("title") == "") | F.col("description").rlike(BLANK_DESCRIPTION)
    if null_is_missing:
        stale = stale | F.col("title").isNull() | F.col("description").isNull()
    return F.coalesce(stale, F.lit(False))


def invalidate_scores(offers: DataFrame, null_is_missing: bool = False) -> DataFrame:
    return offers.withColumn("matching_score", F.when(stale_score(null_is_missing), F.lit(None))
                             .otherwise(F.col("matching_score")))


# ---------------------------------------------------------------- model calls

ModelFn = Callable[[str], str]
REPLIES_SCHEMA = "url string, reply string, model_error string, replied_at timestamp"


# Seconds to wait, as a quota error names them ("retry in 12.5s", "Retry-After: 30").
RETRY_AFTER = re.compile(r"retry\D{0,40}(\d+(?:\.\d+)?)", re.IGNORECASE)
CALL_PAUSE_S = 3.0
QUOTA_PAUSE_S = 60.0


def pause_after(error: str | None, pause_s: float = CALL_PAUSE_S) -> float:
    """Seconds to wait after a call: ``pause_s``, or what a quota error asks for."""
    if error is None or reply_category(None, error) != "quota_error":
        return pause_s
    named = RETRY_AFTER.search(error)
    return max(pause_s, float(named[1]) if named else QUOTA_PAUSE_S)


def call_model(prompts: DataFrame, model_factory: Callable[[], ModelFn],
               partitions: int = 1, pause_s: float = CALL_PAUSE_S) -> DataFrame:
    """One model call per prompt, paced, as ``(url, reply, model_error, replied_at)``.

    ``repartition(partitions)`` bounds the number of concurrent clients; each
    partition builds one client and waits after every call
    (:func:`pause_after`).  A failing call leaves ``reply`` null and records
    the error.  The result has side effects: :func:`send_prompts` stores it
    before anything reads it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            out = []
            for url, prompt in zip(pdf["url"], pdf["prompt"]):
                reply = error = None
                try:
                    reply = model(prompt)
                except Exception as exc:  # the row stays unscored; the error is kept
                    error = f"{type(exc).__name__}: {exc}"
                out.append((url, reply, error, pd.Timestamp.now(tz="UTC").tz_localize(None)))
                time.sleep(pause_after(error, pause_s))
            yield pd.DataFrame(out, columns=["url", "reply", "model_error", "replied_at"])
    return prompts.repartition(partitions).mapInPandas(run, REPLIES_SCHEMA)


def send_prompts(prompts: DataFrame, model_factory: Callable[[], ModelFn], log: RunLog,
                 partitions: int = 1, pause_s: float = CALL_PAUSE_S, calls: int = 100) -> DataFrame:
    """Send every prompt and return the stored replies.

    ``calls`` prompts are sent and their replies stored at a time, so a run
    that stops repeats at most those; called again with its ``log`` it goes
    on with the prompts stored there.
    """
    if log.last() is None:
        numbered = global_rank(prompts.select("url", "prompt"), [F.col("url").asc()], "_n")
        path, stored = log.write(numbered.select("url", "prompt", F.floor(
            (F.col("_n") - 1) / F.lit(calls)).alias("part")), "prompts", 0)
        parts = stored.agg(F.max("part")).first()[0]
        log.commit(0, {"prompts": path}, {"parts": 0 if parts is None else parts + 1})
    first, done = log.records()[0], log.committed_steps()
    stored = log.read(first.tables["prompts"])
    for part in range(int(first.params["parts"])):
        if part + 1 not in done:
            replies = call_model(stored.where(F.col("part") == part), model_factory, partitions, pause_s)
            path, _ = log.write(replies, "replies", part + 1)
            log.commit(part + 1, {"replies": path})
    return log.union_of("replies", REPLIES_SCHEMA)


def resume_states(waiting: DataFrame, replies: DataFrame, winners: DataFrame) -> DataFrame:
    """Per waiting offer what its stored replies are worth: ``url, state,
    calls, new_score``.  ``reused`` has a usable reply (the one in
    ``winners``), ``retry`` has none that is usable, ``new`` has none."""
    calls = replies.groupBy("url").agg(F.count(F.lit(1)).alias("calls"))
    state = (F.when(F.col("new_score").isNotNull(), "reused")
             .when(F.col("calls").isNotNull(), "retry").otherwise("new"))
    return waiting.select("url").join(calls, "url", "left").join(winners, "url", "left").select(
        "url", state.alias("state"), F.coalesce("calls", F.lit(0)).alias("calls"), "new_score")
