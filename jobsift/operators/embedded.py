"""Offer fields in the JSON that pages embed: JSON-LD postings and application state.

The page parse hands on the JSON as text.  It is read here as Variant values, so
postings of any shape are picked and flattened by Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions import text


def _get(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def _is(value: Column, kind: str) -> Column:
    return F.schema_of_variant(value).startswith(kind)


def _items(value: Column) -> Column:
    """The elements of a JSON list; none for anything else."""
    return F.coalesce(F.when(_is(value, "ARRAY"), F.try_variant_get(value, "$", "array<variant>")),
                      F.array().cast("array<variant>"))


def _text(value: Column) -> Column:
    """A JSON string without outer white space, or a number as text; null for the rest."""
    plain = ~F.split_part(F.schema_of_variant(value), F.lit("<"), F.lit(1)).isin("OBJECT", "ARRAY", "VOID")
    return F.when(plain, text.strip(F.try_variant_get(value, "$", "string")))


def _span(low: Column, high: Column) -> Column:
    """'low-high' if either end is given; a missing end reads None."""
    given = ~(text.is_empty(low) & text.is_empty(high))
    return F.when(given, F.concat_ws("-", *[F.coalesce(x, F.lit("None")) for x in (low, high)]))


def posting(scripts: Column) -> Column:
    """The page's job posting: from the first script that holds an object, alone or in a list, that
    object if it is a JobPosting, else the first JobPosting of its graph, else the object itself."""
    objects = lambda items: F.filter(items, lambda x: _is(x, "OBJECT"))
    parsed = F.transform(scripts, lambda s: F.try_parse_json(s))
    found = F.flatten(F.transform(F.filter(parsed, lambda v: v.isNotNull()), lambda v: F.slice(
        objects(F.when(_is(v, "OBJECT"), F.array(v)).otherwise(_items(v))), 1, 1)))
    postings = lambda items: F.filter(items, lambda x: F.coalesce(
        F.try_variant_get(x, "$['@type']", "string") == "JobPosting", F.lit(False)))
    choices = F.flatten(F.transform(F.slice(found, 1, 1), lambda x: F.concat(
        postings(F.array(x)), postings(objects(_items(_get(x, "$['@graph']")))), F.array(x))))
    return F.try_element_at(choices, F.lit(1))


def posting_fields(ld: Column) -> dict[str, Column]:
    """Columns ld_* of a JSON-LD posting."""
    values = lambda paths: [_text(_get(ld, p)) for p in paths]
    first = lambda *paths: F.coalesce(*[F.when(v != "", v) for v in values(paths)])
    address = [first(f"$.jobLocation.address.{part}", f"$.jobLocation[0].address.{part}")
               for part in ("streetAddress", "addressLocality", "addressRegion")]
    place = F.array_join(F.array_compact(F.array(*address)), ", ")
    remote = F.when(F.try_variant_get(ld, "$.jobLocationType", "string") == "TELECOMMUTE", F.lit("Remote"))
    pay = _span(*[_text(_get(ld, f"$.baseSalary.value.{end}")) for end in ("minValue", "maxValue")])
    pay = F.concat_ws(" ", pay, first("$.baseSalary.currency"))
    unit = first("$.baseSalary.value.unitText")
    return {
        "ld_title": first("$.title", "$.name"),
        "ld_company": first("$.hiringOrganization.name", "$.hiringOrganization"),
        "ld_location": F.when(place != "", place).otherwise(remote),
        "ld_salary": F.when((pay != "") & unit.isNotNull(), F.concat_ws("/", pay, unit)).otherwise(pay),
        "ld_description": _text(_get(ld, "$.description")),
        "ld_posted_at": _text(_get(ld, "$.datePosted")),
    }


def state_fields(state: Column) -> dict[str, Column]:
    """Columns state_* of the values found in a page's application state, by field name."""
    value = lambda field: _text(_get(state, f"$.{field}"))
    stack = _get(state, "$.stack")
    listed = F.filter(F.transform(_items(stack), _text), lambda x: ~text.is_empty(x))
    return {
        **{f"state_{field}": value(field) for field in ("title", "company", "location", "description")},
        "state_salary": _span(value("salary_from"), value("salary_to")),
        "state_stack": F.when(F.size(listed) > 0, listed).when(
            _is(stack, "STRING"), F.array(F.try_variant_get(stack, "$", "string"))),
    }
