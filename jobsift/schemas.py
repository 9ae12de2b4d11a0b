"""Fixed schemas of the stored tables.

Every reader applies these schemas instead of inferring them, so a missing
column fails fast and every snapshot a job writes has the same layout.
"""

from pyspark.sql import types as T

S, TS, L, D, I, B = (T.StringType(), T.TimestampType(), T.LongType(),
                     T.DoubleType(), T.IntegerType(), T.BooleanType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITEMAP_FILES = _struct(("file_id", L), ("source", S), ("path", S),
                        ("root_element", S), ("xml", S))

QUEUE = _struct(
    ("url", S), ("source", S), ("status", S), ("added_at", TS), ("last_seen", TS),
    ("lastmod", TS), ("lastmod_raw", S), ("processing_at", TS), ("done_at", TS),
    ("filter_reason", S), ("filtered_at", TS), ("error", S), ("error_at", TS))
QUEUE_COLUMNS = [f.name for f in QUEUE.fields]

PAGES = _struct(("url", S), ("html", S), ("fetched_at", TS), ("elapsed_s", D))

MATCHING_SCORE = _struct(("score", I), ("justification", S),
                         ("missing_skills", T.ArrayType(S)), ("model", S),
                         ("scored_at", TS))

OFFERS = _struct(
    ("url", S), ("source", S), ("title", S), ("company", S), ("salary", S),
    ("location", S), ("stack", T.ArrayType(S)), ("description", S),
    ("posted_at", S), ("lastmod", TS), ("lastmod_raw", S), ("fetched_at", TS),
    ("created_at", TS), ("matching_score", MATCHING_SCORE),
    ("skip_scoring", B), ("skip_reason", S))
OFFER_COLUMNS = [f.name for f in OFFERS.fields]

# Fields an extraction produces for one page; the stored offer adds the
# queue's lastmod, timestamps, score and skip flags.
EXTRACTED_FIELDS = ["title", "company", "salary", "location", "stack",
                    "description", "posted_at"]

ATTEMPTS = _struct(
    ("attempt_id", L), ("run_id", S), ("url", S), ("host", S),
    ("attempted_at", TS), ("outcome", S), ("status", S), ("filter_reason", S),
    ("error", S), ("extraction_score", D), ("elapsed_s", D))

REPLIES = _struct(("url", S), ("reply", S), ("model_error", S),
                  ("replied_at", TS))

DECISIONS = _struct(("url", S), ("skip", B), ("decided_at", TS))

RULE_WORDS = _struct(("list_name", S), ("rule_order", I), ("position", I),
                     ("word", S))

PROFILE = _struct(("profile_id", L), ("text", S))

TABLES = {
    "sitemap_files": SITEMAP_FILES,
    "job_queue": QUEUE,
    "job_pages": PAGES,
    "job_offers": OFFERS,
    "harvest_attempts": ATTEMPTS,
    "model_replies": REPLIES,
    "skip_decisions": DECISIONS,
    "rule_words": RULE_WORDS,
    "cv_profile": PROFILE,
}
