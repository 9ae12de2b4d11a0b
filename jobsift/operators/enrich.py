"""Derived columns of offers: salary figures, city, mode, level, dates,
completeness and the suspicious-description flag.

Each function adds columns with built-in expressions only (no Python UDF),
so they fuse into one whole-stage-codegen projection and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import dates, labels, salary, text

TEXT_FIELDS = ["title", "company", "salary", "location", "description"]


def with_salary(df: DataFrame, column: str = "salary") -> DataFrame:
    """Adds ``salary_min, salary_max, salary_avg, currency, unit``."""
    return df.withColumns(salary.salary_columns(column))


def with_city(df: DataFrame, column: str = "location") -> DataFrame:
    return df.withColumn("city", labels.city(column))


def with_work_mode(df: DataFrame, groups=labels.MODE_GROUPS, out: str = "mode") -> DataFrame:
    """Adds the work mode; the lower-cased text is staged in its own column
    so each stem test reads it instead of lower-casing the description again."""
    staged = df.withColumn("_mode_t", labels.mode_text("location", "description"))
    return staged.withColumn(out, labels.mode_of("_mode_t", groups)).drop("_mode_t")


def with_level(df: DataFrame, groups=labels.LEVEL_GROUPS) -> DataFrame:
    staged = df.withColumn("_level_t", labels.level_text("title"))
    return staged.withColumn("level", labels.level_of("_level_t", groups)).drop("_level_t")


def with_timestamps(df: DataFrame) -> DataFrame:
    """``posted_ts/posted_epoch`` from the raw ``posted_at`` text and
    ``lastmod_ts/lastmod_epoch`` from ``lastmod`` else ``lastmod_raw``.
    Unparsed or absent values give a null instant and epoch 0."""
    posted = dates.parse_iso("posted_at")
    lastmod = F.coalesce(F.col("lastmod"), dates.parse_iso("lastmod_raw"))
    return (df.withColumns({"posted_ts": posted, "lastmod_ts": lastmod})
              .withColumns({"posted_epoch": dates.epoch_micros("posted_ts"),
                            "lastmod_epoch": dates.epoch_micros("lastmod_ts")}))


def n_present_fields(stack_col: str = "stack") -> F.Column:
    """Present fields among title, company, salary, location, description, stack.

    Text is present when not null and not ``""`` (whitespace alone counts);
    the stack when it is a non-empty array.
    """
    n = F.lit(0)
    for c in TEXT_FIELDS:
        n = n + text.present(c).cast("int")
    stack_ok = F.col(stack_col).isNotNull() & (F.size(stack_col) > 0)
    return n + stack_ok.cast("int")


def with_completeness(df: DataFrame, min_fields: int = 3) -> DataFrame:
    """Adds ``n_fields``, ``extraction_score`` (n / 6 * 10) and ``passed``."""
    return (df.withColumn("n_fields", n_present_fields())
              .withColumns({"extraction_score": F.col("n_fields") / F.lit(6.0) * 10,
                            "passed": F.col("n_fields") >= min_fields}))


# Tokens that make a digit-heavy description look like a salary line.
SALARY_LINE_TOKENS = ["pln", "eur", "usd", "gbp", "chf", "net/month", "b2b"]
MIN_DESCRIPTION_CHARS = 40


def suspicious(description, location, title) -> F.Column:
    """True when a description is probably not a real one.

    Absent; shorter than 40 characters after normalising; equal to the
    location or title; or more digits than letters while naming a currency
    or pay term, or ending with the location.
    """
    return suspicious_normalised(description, text.norm(description), text.norm(location),
                                 text.norm(title))


def suspicious_normalised(description, d, loc, ttl) -> F.Column:
    """:func:`suspicious` over already normalised description ``d``,
    location ``loc`` and title ``ttl``."""
    digits = count_matching_chars(d, r"\p{Nd}")
    letters = count_matching_chars(d, r"\p{L}")
    money = text.contains_any(d, SALARY_LINE_TOKENS) | ((loc != "") & d.endswith(loc))
    # The cheap token test comes first so the character counts run only on
    # descriptions that name money.
    return (text.is_empty(description)
            | (F.char_length(d) < MIN_DESCRIPTION_CHARS)
            | (d == loc) | (d == ttl)
            | (money & (digits > letters)))


def count_matching_chars(c: F.Column, char_class: str) -> F.Column:
    """Characters of ``c`` in ``char_class``: the length lost by deleting
    them (one pass, one new string), instead of materialising every match."""
    return F.char_length(c) - F.char_length(F.regexp_replace(c, f"{char_class}+", ""))


def with_suspicious(df: DataFrame, description: str = "description", location: str = "location",
                    title: str = "title", out: str = "suspicious") -> DataFrame:
    """Adds the suspicious-description flag.  The three texts are normalised
    once in their own projection; the tests then read those columns."""
    staged = df.withColumns({"_sus_d": text.norm(description), "_sus_l": text.norm(location),
                             "_sus_t": text.norm(title)})
    flag = suspicious_normalised(F.col(description), F.col("_sus_d"), F.col("_sus_l"),
                                 F.col("_sus_t"))
    return staged.withColumn(out, flag).drop("_sus_d", "_sus_l", "_sus_t")
