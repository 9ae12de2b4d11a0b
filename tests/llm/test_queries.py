"""The corpus jobs on tables of folders, where their parts and thresholds are set; all texts are made up."""

import zlib

import pytest

from jobsift.llm import queries


def share(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Half of the labels are toxic; invented words stand for insults and for two languages.
    folder = str(tmp_path_factory.mktemp("tables"))
    words = {"xx": "kata moru sila benu toka", "yy": "wrzsch ptrokh gdzych brnosz krzyv"}
    docs = [(i, f"{words['xx' if i % 3 else 'yy']} {i}" + " zlurp grobnik" * (i % 2), "xx" if i % 3 else "yy") for i in range(400)]
    odd = ["×", "。", "؟", "٣٤", "१२", "", " 12 !", None]
    docs += [(1000 + i, t, None) for i, t in enumerate(odd)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_documents_follow_their_score_alone(spark, tables):
    rows = queries.toxic_documents(spark, tables).collect()
    assert len(rows) == 408
    for r in rows:
        assert r.held_out == (share(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.predicted == int(r.score >= 0.3)
        assert r.doc_id >= 400 or r.predicted == 1 or r.doc_id % 2 == 0


def test_texts_without_letters_have_no_language(spark, tables):
    rows = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert all(r.held_out == (share(i, 4) == 2) for i, r in rows.items())
    assert {rows[i].lang_pred for i in range(1000, 1008)} == {"und"}
    assert all(rows[i].lang_pred == ("xx" if i % 3 else "yy") for i in range(400))


def test_likelihoods_learn_from_six_sevenths(spark, tables):
    rows = {r.doc_id: r for r in queries.document_likelihoods(spark, tables).collect()}
    assert all(r.held_out == (share(i, 7) == 2) for i, r in rows.items())
    assert sum(r.n_tokens for r in rows.values() if not r.held_out) == rows[0].train_tokens
