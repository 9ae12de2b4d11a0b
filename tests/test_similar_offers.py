"""Groups of similar offers against a comparison of all pairs, and closeness to a CV against SQL."""

import random
import re

import pytest
from compare import assert_same

from jobsift.operators import similar_texts, similarity
from jobsift.plans import ranking
from jobsift.sinks import files


def plain_groups(rows, percent=80):
    sets = []
    for _, text in rows:
        words = [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
        sets.append(frozenset(zip(words, words[1:], words[2:])))
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and top(i) != top(j) and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    members = {}
    for i, (key, _) in enumerate(rows):
        members.setdefault(top(i), []).append(key)
    return sorted((rows[i][0], min(members[top(i)]), len(members[top(i)])) for i in range(len(rows)))


def test_groups_equal_those_of_all_pairs(spark):
    # Invented postings: a job with few changes in each copy, boilerplate that all share, and odd rows.
    rng = random.Random(7)
    rows = [("n1", None), ("n2", ""), ("n3", "two words"), ("n4", "Two words"), ("n5", "one two THREE"), ("n6", "one, two three!")]
    about = [f"about{k}" for k in range(15)]
    for job in range(8):
        base = [f"job{job}x{k}" for k in range(rng.choice([3, 12, 60]))]
        for copy in range(30):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
            rows.append((f"job{job}/{copy:02d}", " ".join(words + about)))
    df = spark.createDataFrame(rows, "url string, text string")
    assert sorted(map(tuple, similar_texts.similar_groups(df, "url", "text").collect())) == plain_groups(rows)
    assert not similar_texts.similar_groups(df.limit(0), "url", "text").take(1)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_stored_offers_are_grouped_as_by_all_pairs(spark, folder, request):
    tables = request.getfixturevalue(folder)
    offers = [tuple(r) for r in ranking._offers(spark, tables).select("url", "description").collect()]
    assert sorted(map(tuple, ranking.near_duplicate_offers(spark, tables).collect())) == plain_groups(offers)


def test_closeness_to_the_cv_equals_sql(spark, sf_mid):
    assert_same(ranking.cv_similarity(spark, sf_mid), ranking.CV_SIMILARITY_SQL, sf_mid)


def test_offers_without_text_or_shared_terms_are_not_close(spark):
    offers = spark.createDataFrame([("a", "Spark engineer", ["SQL", None], None), ("b", None, None, None), ("c", "cook", [], "soups"),
                                    ("d", "engineer: SPARK sql", [], "")], "url string, title string, stack array<string>, description string")
    profiles = spark.createDataFrame([(1, "spark, sql, engineer"), (2, None), (3, "!")], "profile_id long, text string")
    found = {(r.profile_id, r.url): round(r.similarity, 9) for r in similarity.cv_similarity(offers, profiles).collect()}
    assert found == {(p, u): 1.0 if p == 1 and u in "ad" else 0.0 for p in (1, 2, 3) for u in "abcd"}


def test_terms_are_counted_for_few_offers_at_once(spark, sf_mid, monkeypatch):
    tasks = {}

    def snapshot(df, name):
        tasks[name] = df.rdd.getNumPartitions()
        return files.snapshot(df, name)

    monkeypatch.setattr(similarity, "snapshot", snapshot)
    monkeypatch.setattr(similarity, "OFFERS_PER_TASK", 10)
    monkeypatch.setattr(similarity, "COMMON", 3)        # most terms are rare
    assert_same(ranking.cv_similarity(spark, sf_mid), ranking.CV_SIMILARITY_SQL, sf_mid)
    assert tasks["offer_terms"] == ranking._offers(spark, sf_mid).count() // 10
