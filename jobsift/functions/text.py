"""Text Column helpers shared by the rules, labels and reports.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions import keywords

# Whitespace as Python's str.split()/str.strip() see it: Unicode White_Space
# plus the four ASCII information separators (0x1c-0x1f).  Java's \s alone
# misses no-break spaces, so the (?U) flag is required.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
# The same characters one by one, for trimming without a search through the text.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0e), *range(0x1c, 0x21), 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b),
                             0x2028, 0x2029, 0x202f, 0x205f, 0x3000]))
# Runs of white space other than a single plain space, which needs no replacing.
_UNEVEN_WS = f"(?U){WS_CLASS}(?:{WS_CLASS}+|(?<! ))"
_ONLY_WS = f"(?U)^{WS_CLASS}*$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (like ``str.strip()``)."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def collapse(c: Column | str) -> Column:
    """Runs of Unicode whitespace become one space; the ends are stripped."""
    return F.trim(F.regexp_replace(col_(c), _UNEVEN_WS, " "))


def norm(c: Column | str) -> Column:
    """Null to empty, lower-case, collapse whitespace, strip."""
    return collapse(F.lower(F.coalesce(col_(c), F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_(c)
    return c.isNull() | c.rlike(_ONLY_WS)


def is_empty(c: Column | str) -> Column:
    """True for null or ``""`` (whitespace alone still counts as present)."""
    c = col_(c)
    return c.isNull() | (c == "")


def present(c: Column | str) -> Column:
    return ~is_empty(c)


def or_dash(c: Column | str) -> Column:
    """Stored text, or ``-`` when it is null or empty."""
    c = col_(c)
    return F.when(is_empty(c), F.lit("-")).otherwise(c)


def regex_literal(word: str) -> str:
    """``word`` as a Java regex matching itself: every character that is not
    a letter, digit or space is escaped."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in word)


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Substring test against a list of literal words (no word boundaries).

    One byte-level ``contains`` per word: fastest when ``text`` is a column
    (stage costly texts in their own projection first).  Long lists are found
    in one pass (:mod:`jobsift.functions.keywords`).
    """
    words = list(dict.fromkeys(words))
    if len(words) > keywords.MANY_WORDS:
        return text.isNotNull() & keywords.least_match(text, [(w, 0) for w in words]).isNotNull()
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def contains_any_once(text: Column, words: Iterable[str]) -> Column:
    """:func:`contains_any` as one regex alternation that reads ``text`` once.

    For filters: the optimizer pushes a filter below the projection that
    staged ``text`` and substitutes its expression back, so a chain of
    ``contains`` would normalise the text once per word.
    """
    words = list(dict.fromkeys(words))
    if len(words) > keywords.MANY_WORDS:
        return contains_any(text, words)
    if not words:
        return F.lit(False)
    if len(words) == 1:
        return text.contains(F.lit(words[0]))
    return text.rlike("|".join(regex_literal(w) for w in words))


def first_match(text: Column, groups: list[tuple[str, Iterable[str]]],
                default: str | None) -> Column:
    """Label of the first group whose words occur in ``text``, else ``default``."""
    expr = None
    for label, words in groups:
        cond = contains_any(text, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def url_authority(url: Column | str) -> Column:
    """Text after ``://`` up to the first ``/``, ``?`` or ``#``."""
    return F.regexp_extract(col_(url), r"://([^/?#]*)", 1)
