"""Corpus operators against plain versions of the same rules, on rows made up for the tests."""

import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from jobsift.llm import (byte_bpe, decontamination, exact_search, language_spans, ngram_model, personal_data,
                         simhash, substring_dedup, token_counts, toxicity)
from jobsift.llm.components import components

PASSAGE = " ".join(f"shared{i}" for i in range(20))
TEXTS = [(3, f"one two {PASSAGE} three"), (1, f"{PASSAGE} alone"), (2, None), (4, ""), (5, "\t \n"),
         (6, f"{PASSAGE} alone"), (6, f"{PASSAGE} alone"), (None, f"end {PASSAGE}"), (7, "x" * 100_000), (8, "é 日本 😀")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("bucket", F.lit("clash"))


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_later_copies_of_a_passage_are_cut(docs):
    rows = substring_dedup.remove_repeats(docs, min_words=13).collect()
    cut = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows)
    assert cut == [(0, 21, 20), (1, 21, 0), (2, 0, 0), (3, 23, 20), (4, 0, 0), (5, 0, 0), (6, 21, 21), (6, 21, 21),
                   (7, 1, 0), (8, 3, 0)]
    assert {r.kept_text for r in rows if r.doc_id == 3} == {"one two three"}


def test_tokens_equal_tiktoken_and_decode_to_the_text(docs, ranks_path):
    ranks = byte_bpe.parse_ranks(open(ranks_path, "rb").read())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.replace(r"\x20", " "), mergeable_ranks=ranks,
                              special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.token_ids == other.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")


def test_stream_decoding_waits_for_whole_characters():
    stream = byte_bpe.Utf8Stream(byte_bpe.Decoder({"é".encode()[:1]: 0, "é".encode()[1:]: 1, b"a": 2}))
    assert [stream.feed([0]), stream.feed([1, 2]), stream.feed([0]), stream.close()] == ["", "éa", "", "�"]
    assert [stream.read([0, 1, 2, 0, 1], chunk=n) for n in (1, 2, 3, 9)] == ["éaé"] * 4 and stream.read([]) == ""


def test_token_totals_add_revisions_and_ignore_a_repeated_batch(spark):
    schema = "source string, lang string, tokenizer string, tokens int, old_tokens int"
    totals = token_counts.TokenTotals.fresh(spark)
    first = spark.createDataFrame([("a", "en", "v1", 10, None), ("a", "en", "v1", 5, None), (None, "de", "v1", 7, None)], schema)
    assert totals.commit(1, first)
    changes = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", 8, 5), (None, "de", "v1", None, 7)], schema)
    assert totals.commit(2, changes) and not totals.commit(2, changes) and not totals.commit(1, first)
    assert list(map(tuple, totals.read().collect())) == [("a", "en", "v1", 1, 8)]
    came = spark.createDataFrame([("b", "en", "v2", 3), ("a", "en", "v1", 9)], "source string, lang string, tokenizer string, tokens int")
    went = spark.createDataFrame([("a", "en", "v1", 8)], came.schema)
    assert totals.commit(3, token_counts.changes(came, went))
    assert sorted(map(tuple, totals.read().collect())) == [("a", "en", "v1", 1, 9), ("b", "en", "v2", 1, 3)]


def test_toxic_texts_are_found_by_their_neighbours(spark):
    # Invented words stand for insults.
    rows = [(i, f"the weather {i} is fine " + (f"you {'grobnik' if i % 8 else 'grobnak'} zlurp" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "what a zlurp grobnik"), (2, "fine weather"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(new, index).collect()}
    assert scores[1].score > 0.7 and all(n.toxic for n in scores[1].neighbours)
    assert scores[2].score < 0.3 and scores[3].score < 0.3


def test_mixed_text_gets_a_span_for_each_language(spark):
    words = {"xx": "kata moru sila benu toka", "yy": "wrzsch ptrokh gdzych brnosz krzyv"}
    rows = [(k, " ".join(np.random.default_rng(i).permutation(v.split()))) for k, v in words.items() for i in range(30)]
    model = language_spans.fit(spark.createDataFrame(rows, "lang string, text string"))
    mixed = f"{words['xx']} {words['xx']}. {words['yy']} {words['yy']}"
    new = spark.createDataFrame([(1, mixed), (2, "123 !"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.language for r in language_spans.label(new, model).collect()}
    assert [(s.lang, mixed[s.start:s.end]) for s in found[1].spans] == [
        ("xx", f"{words['xx']} {words['xx']}"), ("yy", f"{words['yy']} {words['yy']}")]
    assert found[2].lang == found[3].lang == "und"


def test_search_equals_a_full_sort(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (60, 5))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(99, None), (98, [1, None])],
                               "id long, vector array<long>")
    got = exact_search.top_k(df.where("id % 10 = 0"), df, k=7).collect()
    scores = vectors @ vectors.T
    expected = [(q, n + 1, int(i), int(scores[q, i])) for q in range(0, 60, 10)
                for n, i in enumerate([i for i in np.lexsort((np.arange(60), -scores[q])) if i != q][:7])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_benchmark_passages_and_short_items_are_found(spark, docs):
    items = spark.createDataFrame([(1, " ".join(PASSAGE.split()[3:14]).upper()), (2, "Alone!"), (3, None), (4, "absent words")],
                                  "item_id long, text string")
    found = [(r.doc_id, r.leaks) for r in decontamination.find_leaks(docs, items).collect()]
    assert sorted((i, tuple(x.items), [(s.start, s.end) for s in x.spans]) for i, x in found if i and x.spans) == [
        (1, ("1", "2"), [(3, 14), (20, 21)]), (3, ("1",), [(5, 16)]), (6, ("1", "2"), [(3, 14), (20, 21)]),
        (6, ("1", "2"), [(3, 14), (20, 21)])]


def test_near_fingerprints_are_linked_through_others(spark):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(100, 200):                                   # a chain, each three bits from the last
        prints[i] = prints[i - 1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, 3, replace=False).astype(np.uint64))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    found = {r.node: r.root for r in components(simhash.links(df, distance=4)).collect()}
    assert len({found[int(p)] for p in prints[99:200].view(np.int64)}) == 1
    assert all(int(p) not in found for p in prints[:99].view(np.int64))
    assert not simhash.one_of_each(df.limit(0).selectExpr("fingerprint doc_id", "'' text")).take(1)


def test_personal_data_formats_and_a_learned_context(spark):
    # Invented people and numbers.
    rows = [(i, f"my home phone +1 (606) 555-78{i:02d} ok") for i in range(40)] + [(90, "their home phone 555 0100 22"), (91, None)]
    df = spark.createDataFrame(rows + [(92, "a@b.example 10.0.0.300 10.0.0.3 card 4111 1111 1111 1111")], "doc_id long, text string")
    found = personal_data.find(df, personal_data.learn_contexts(df)).withColumn(
        "clean", personal_data.redact(F.col("text"), F.col("personal.spans")))
    clean = {r.doc_id: r.clean for r in found.collect()}
    assert clean[0] == "my home phone <phone> ok" and clean[90] == "their home phone <phone>" and clean[91] is None
    assert clean[92] == "<email> 10.0.0.300 <ip> card <card>"


def test_likelihoods_count_every_token(spark, docs):
    rows = {r.doc_id: r for r in ngram_model.score(docs, F.col("doc_id") != 3).collect()}
    tokens = [len(re.findall(r"\S+", t or "")) + 1 for i, t in TEXTS if i and i != 3]
    assert rows[3].train_tokens == sum(tokens) and not rows[3].trained
    assert (rows[3].n_tokens, rows[3].n_known) == (24, 21)
    assert rows[2].n_tokens == 1 and rows[1].score > rows[1].base_score


def test_likelihoods_do_not_depend_on_how_much_is_sent_at_once(spark):
    # Invented texts: two frequent words and many rare ones.
    texts = spark.createDataFrame([(i, f"one two rare{i % 30} other{i % 20}") for i in range(120)], "doc_id long, text string")
    score = lambda **limits: [tuple(r) for r in ngram_model.score(texts, F.col("doc_id") >= 20, **limits).orderBy("doc_id").collect()]
    assert score(max_part_bytes=1) == score()
    counts = ngram_model.Counts([{"keys": ngram_model.pack(np.array([7, 3], dtype=np.uint64)),
                                  "counts": ngram_model.pack(np.array([70, 30]))}])
    assert counts.count(np.array([3, 5, 7, 9], dtype=np.uint64)).tolist() == [30, 0, 70, 0]


def test_few_unseen_pairs_are_reported_however_small_the_parts(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 40_000).astype(np.uint64)
    seen, unseen = keys[:20_000], keys[20_000:]
    rows = [(int(b), ngram_model._segment(own := seen[seen % np.uint64(7) == b], np.full(len(own), 5), 10), b"") for b in range(7)]
    segments = spark.createDataFrame(rows, "bucket int, keys binary, counts binary")
    parts = ngram_model._in_parts(segments, 7, lambda held: ngram_model.Filter(held, 7), max_part_bytes=30_000)
    assert len(parts.shared) > 1
    assert (parts.count(seen) > 0).all() and (parts.count(unseen) > 0).mean() < 0.02


def test_a_pair_seen_once_is_likelier_than_one_never_seen(spark):
    # Invented texts: all words are equally frequent, and each pair of the first ones occurs once.
    texts = [(i, f"left{i} right{i}") for i in range(50)] + [(100, "left1 right1"), (101, "left1 right2")]
    rows = {r.doc_id: r for r in ngram_model.score(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert rows[100].base_score == rows[101].base_score and rows[100].score > rows[101].score + 0.5


def test_texts_without_toxic_neighbours_stay_when_half_the_labels_are_toxic(spark, tmp_path):
    # Invented words stand for insults.
    rows = [(i, f"weather {i} is fine" + " zlurp grobnik" * (i % 2), i % 2) for i in range(200)] + [(900, "a clean text", None), (901, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    df.where("toxic is not null").select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.reject_toxic(spark, df.select("doc_id", "text"), str(tmp_path)).collect()}
    assert kept == {*range(0, 200, 2), 900, 901}


def test_contexts_are_learned_until_no_new_number_is_found(spark):
    # Invented numbers: the five contexts of each level know the level's numbers and show one of the next.
    number = lambda level, i: f"55501{level}{i}" if level else f"+1 606 555 010{i}"
    texts = [f"call{level}{k} desk {n} ok" for level in range(5) for k in range(5)
             for n in [*(number(level, i) for i in range(5)), number(level + 1, k)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "in room 777 0199", None])], "doc_id long, text string")
    found = personal_data.find(df, personal_data.learn_contexts(df)).collect()
    assert len(found) == len(texts) + 2
    assert {r.text for r in found if not r.personal.spans} == {"in room 777 0199", None}
