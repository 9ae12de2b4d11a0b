"""Page extraction: hand-derived page cases, a render/extract round trip and
DuckDB statements for the table-level page jobs."""

import datetime as dt
import html as htmlmod
import json
import os

import pyarrow as pa
import pytest

from compare import assert_same
from jobsift.operators import dom
from jobsift.plans import pages

SQL_CASES = [
    ("route_pages", pages.ROUTE_PAGES_SQL),
    ("page_archive", pages.PAGE_ARCHIVE_SQL),
    ("fetch_batch_offline", pages.FETCH_BATCH_OFFLINE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(pages, name)(spark, d), sql, d)


JJ = "https://justjoin.example/offers/x"
LONG = "Projektujemy i rozwijamy potoki danych dla zespołów analitycznych w całej firmie."


def test_unclosed_tags_and_script_text():
    root = dom.parse('<div class="salary"><span>10 PLN<script>var x="</p>";</script>'
                     '<!-- hidden --></div><p>after')
    assert dom.first_text(root, ["[class*='salary']"]) == "10 PLN"
    assert dom.first_text(root, ["p"]) == "after"


# Offer fields made up for the test.
ROUND_TRIP = [
    {"title": "Inżynier danych", "company": "Bałt & Syn", "salary": "10 000 - 12 000 PLN/month",
     "location": "Gdańsk", "stack": ["Python", "SQL", "Python"], "description": LONG},
    {"title": "QA <Automation>", "company": "Kormoran", "salary": "120 PLN/h",
     "location": "Sopot, pomorskie", "stack": ["Selenium"], "description": LONG + " Zdalnie."},
]


def _render(site, o):
    e = htmlmod.escape
    stack = "".join(f"<li>{e(s)}</li>" for s in o["stack"])
    if site == "justjoin":
        return (f'<html><body><h1 data-cy="offer-title">{e(o["title"])}</h1>'
                f'<a href="/companies/1">{e(o["company"])}</a>'
                f'<div data-cy="salary">{e(o["salary"])}</div>'
                f'<div data-cy="offer-location">{e(o["location"])}</div>'
                f'<ul data-cy="stack">{stack}</ul>'
                f'<div data-cy="offer-description"><p>{e(o["description"])}</p></div>')
    return (f'<html><body><h1>{e(o["title"])}</h1><div class="company-name">{e(o["company"])}'
            f'</div><span class="salary">{e(o["salary"])}</span><p class="location">'
            f'{e(o["location"])}</p><div class="tech-list"><ul>{stack}</ul></div>'
            f'<section><h3>Requirements</h3><p>{e(o["description"])}</p></section>')


def test_selectors_find_elements_in_document_order():
    page = dom.parse("<div id=a class='x y'><p class=y>1</p><P>2<b class='z y' data-k='long-value'>3</b></P></div>"
                     "<section><p id=a>4</p><br class=y></section>")
    text = lambda selector: [n.text() or n.tag for n in dom.selector(selector).select(page)]
    assert text("p") == ["1", "23", "4"] and text(".y") == ["123", "1", "3", "br"]
    assert text("#a") == ["123", "4"] and text("div .y, section p, .x") == ["123", "1", "3", "4"]
    assert text("[data-k*='value'], p#a") == ["3", "4"] and text("b.y[data-k='long-value']") == ["3"]
    assert text("nav") == text("p.missing") == [] and dom.selector("section p, b").select_one(page).text() == "3"
