"""Derived labels of an offer: city, work mode and seniority level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import col_, first_match, is_blank, strip

# Work-mode stems, first group wins; matched as substrings of
# lower(location + " " + description) without collapsing whitespace.
MODE_GROUPS = [
    ("remote", ["remote", "zdal", "wfh", "work from home"]),
    ("hybrid", ["hybrid", "hybryd"]),
    ("onsite", ["on-site", "onsite", "stacjonar", "office"]),
]

# Seniority stems, first group wins; matched as substrings of lower(title).
LEVEL_GROUPS = [
    ("junior", ["intern", "staż", "staz", "junior"]),
    ("mid", ["mid", "regular"]),
    ("senior", ["senior", "lead", "principal", "staff"]),
]

# Display labels of the work modes on review cards.
MODE_LABELS = {"remote": "Remote", "hybrid": "Hybrid", "onsite": "On-site",
               "unspecified": "Unspecified"}

# Location stems that make the city label "Remote".
REMOTE_CITY_STEMS = ["remote", "zdal"]


def city(location: Column | str) -> Column:
    """One city label from a free-text location.

    ``Remote`` when the lower-cased text contains a remote stem; otherwise the
    last comma-separated part that is not blank, stripped, case kept.
    """
    loc = col_(location)
    low = F.lower(loc)
    parts = F.filter(F.transform(F.split(loc, ","), lambda p: strip(p)),
                     lambda p: p != "")
    last = F.try_element_at(parts, F.lit(-1))
    remote = F.lit(False)
    for stem in REMOTE_CITY_STEMS:
        remote = remote | low.contains(stem)
    return (F.when(is_blank(loc), F.lit(None).cast("string"))
             .when(remote, F.lit("Remote"))
             .otherwise(last))


def mode_text(location: Column | str, description: Column | str) -> Column:
    """The text work modes are read from: lower(location + " " + description)."""
    return F.lower(F.concat_ws(" ", F.coalesce(col_(location), F.lit("")),
                               F.coalesce(col_(description), F.lit(""))))


def level_text(title: Column | str) -> Column:
    return F.lower(F.coalesce(col_(title), F.lit("")))


def mode_of(text: Column | str, groups=MODE_GROUPS) -> Column:
    """Work mode of a :func:`mode_text` column."""
    return first_match(col_(text), groups, "unspecified")


def level_of(text: Column | str, groups=LEVEL_GROUPS) -> Column:
    """Seniority level of a :func:`level_text` column."""
    return first_match(col_(text), groups, "unspecified")


def work_mode(location: Column | str, description: Column | str,
              groups=MODE_GROUPS) -> Column:
    """Single-expression form of the work mode; on tables stage
    :func:`mode_text` in its own column and use :func:`mode_of`."""
    return mode_of(mode_text(location, description), groups)


def level(title: Column | str, groups=LEVEL_GROUPS) -> Column:
    return level_of(level_text(title), groups)


def mode_label(mode: Column | str) -> Column:
    expr = None
    for key, label in MODE_LABELS.items():
        cond = col_(mode) == key
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
