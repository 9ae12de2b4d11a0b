"""Toxicity by the nearest labelled examples.

Terms are words and their first letters, so that inflected insults share a term.  Terms
that are no more frequent in toxic examples than in others are no evidence and are left
out.  The rest weigh texts by TF-IDF, and a text's neighbours are those examples with the highest
cosine.  They are found exactly, with a block-max inverted index: examples lie in blocks,
every term knows its largest weight in each block, and blocks that cannot beat the
neighbours found so far are not opened.

Neighbours vote by their cosine, against a prior that stands for what a text without
known terms would get; its weight is the one that predicts the examples themselves best
when each is left out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.packing import bucket_count, by_bucket, packed_rows, unpacked
from jobsift.llm.words import ALPHANUMERIC, Words, word_slices

STEM_BYTES = 4
BLOCK = 256                 # examples in a block of the index
SCORED = "struct<score:double,neighbours:array<struct<example:long,cosine:double,toxic:int>>>"


def terms_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, occurrences) of a slice of texts, sorted by row."""
    stems = words._replace(end=np.minimum(words.end, words.start + STEM_BYTES))
    terms = np.concatenate([words.hashes(lower=True), ~stems.hashes(lower=True)])
    row = np.tile(words.row, 2)
    order = np.lexsort((terms, row))
    row, terms = row[order], terms[order]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (terms[1:] != terms[:-1]))[:len(row)])
    return row[new], terms[new], np.diff(np.append(new, len(row)))


def _document_counts(batches, buckets: int):
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for i, j, words in word_slices(batch.column(0), ALPHANUMERIC):
            row, terms, _ = terms_of(words)
            keys, at = np.unique(terms, return_inverse=True)
            yield packed_rows(list(by_bucket((keys % np.uint64(buckets)).astype(np.int32), keys=keys,
                                             docs=np.bincount(at, minlength=len(keys)),
                                             toxic=np.bincount(at, toxic[i:j][row], len(keys)).astype(np.int64))),
                              ["keys", "docs", "toxic"])


def _telling(table: pa.Table, n: int, n_toxic: int, least: float) -> pa.Table:
    """Terms that toxic examples have more often than chance, by at least ``least`` deviations."""
    x = unpacked(table, keys=np.uint64, docs=np.int64, toxic=np.int64)
    keys, at = np.unique(x["keys"], return_inverse=True)
    docs, toxic = np.bincount(at, x["docs"], len(keys)), np.bincount(at, x["toxic"], len(keys))
    share = n_toxic / n
    deviation = (toxic - docs * share) / np.sqrt(docs * share * (1 - share) + 1e-9)
    keep = (deviation >= least) & (docs >= 2)
    return pa.table({"term": keys[keep].view(np.int64), "docs": docs[keep].astype(np.int64), "deviation": deviation[keep]})


class Index(NamedTuple):
    terms: np.ndarray       # hashes of the terms used, sorted
    idf: np.ndarray
    examples: np.ndarray    # ids of the examples that have such terms
    toxic: np.ndarray
    cuts: np.ndarray        # postings of term t in block b are cuts[t, b]:cuts[t, b + 1]
    posting: np.ndarray     # the example of each posting
    weight: np.ndarray
    most: np.ndarray        # the largest weight of each term in each block
    prior: float
    prior_weight: float


def _vectors(words: Words, terms: np.ndarray, idf: np.ndarray):
    """(row, term number, weight) of a slice of texts, of length 1 for each row."""
    row, term, count = terms_of(words)
    at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
    used = terms[at] == term if len(terms) else np.zeros(len(term), dtype=bool)
    row, at = row[used], at[used]
    weight = (1 + np.log(count[used])) * idf[at]
    norm = np.sqrt(np.bincount(row, weight ** 2, len(words.first) - 1))
    return row, at, weight / norm[row]


def nearest(index: Index, terms: np.ndarray, weights: np.ndarray, k: int, leave: int = -1
            ) -> tuple[np.ndarray, np.ndarray]:
    """The k examples with the highest cosine above 0 and their cosines; equal ones by place.
    ``leave``: an example not to be found."""
    bound = weights @ index.most[terms]
    places, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
    for b in np.argsort(-bound, kind="stable"):
        if bound[b] <= 0 or len(cosines) == k and bound[b] < cosines[-1] - 1e-12:
            break
        scores = np.zeros(BLOCK)
        for t, w in zip(terms, weights):
            part = slice(index.cuts[t, b], index.cuts[t, b + 1])
            scores[index.posting[part] - b * BLOCK] += w * index.weight[part]
        found = np.flatnonzero(scores > (cosines[-1] - 1e-12 if len(cosines) == k else 0))
        found = found[found + b * BLOCK != leave]
        if not len(found):
            continue
        places, cosines = np.append(places, found + b * BLOCK), np.append(cosines, scores[found])
        best = np.lexsort((places, -np.round(cosines, 12)))[:k]
        places, cosines = places[best], cosines[best]
    return places, cosines


def _votes(index: Index, places: np.ndarray, cosines: np.ndarray, prior_weight: float) -> float:
    return float((cosines @ index.toxic[places] + prior_weight * index.prior) / (cosines.sum() + prior_weight))


def choose_examples(labels: DataFrame, max_examples: int) -> DataFrame:
    """About ``max_examples`` rows (or all, if fewer) of ``labels`` (doc_id, toxic), an even share of
    both labels by a hash of the id.  An id with both labels counts as toxic."""
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = labels.count()
    share = min(1.0, max_examples / max(total, 1))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 5_000, k: int = 15,
        least_deviation: float = 6.0, text: str = "text") -> Index:
    """Index labelled examples: documents whose ``doc_id`` is in ``labels`` (doc_id, toxic 0 or 1).

    At most about ``max_examples`` labels are used, so they are sent to the documents and the index
    fits in memory.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(choose_examples(labels, max_examples)), "doc_id").select(
        "text", F.col("toxic").cast("long").alias("toxic"), "doc_id").checkpoint()
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    found = []
    if 0 < n_toxic < n:
        buckets = bucket_count(docs.sparkSession)
        found = rows.mapInArrow(lambda b: _document_counts(b, buckets), "bucket int, keys binary, docs binary, toxic binary") \
            .groupBy("bucket").applyInArrow(lambda t: _telling(t, n, n_toxic, least_deviation),
                                            "term long, docs long, deviation double") \
            .orderBy(F.desc("deviation"), "term").limit(max_terms).collect()
    terms = np.array([r.term for r in found], dtype=np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, idf = terms[order], np.log(1 + n / np.array([r.docs for r in found] or [1.0])[order if len(order) else [0]])

    def vectors(batches):
        for batch in batches:
            for i, j, words in word_slices(batch.column(0), ALPHANUMERIC):
                row, term, weight = _vectors(words, terms, idf)
                cuts = np.searchsorted(row, np.arange(j - i + 1))
                part = lambda x: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x))
                yield pa.record_batch([batch.column(2)[i:j], batch.column(1)[i:j], part(term), part(weight)],
                                      names=["doc_id", "toxic", "terms", "weights"])

    kept = rows.mapInArrow(vectors, "doc_id long, toxic long, terms array<long>, weights array<double>") \
        .where(F.size("terms") > 0).toPandas().sort_values("doc_id", ignore_index=True)    # the bounded examples
    return _build(terms, idf, kept, n_toxic / n if n else 0.0, k)


def _build(terms, idf, kept, prior: float, k: int) -> Index:
    lengths = kept["terms"].map(len).to_numpy(dtype=np.int64)
    example = np.repeat(np.arange(len(kept)), lengths)
    term = np.concatenate([*kept["terms"], np.zeros(0, dtype=np.int64)]).astype(np.int64)
    weight = np.concatenate([*kept["weights"], np.zeros(0)])
    order = np.lexsort((example, term))
    example, term, weight = example[order], term[order], weight[order]
    blocks = -(-len(kept) // BLOCK)
    cell = term * blocks + example // BLOCK
    cuts = np.searchsorted(cell, np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
    most = np.zeros((len(terms), blocks))
    np.maximum.at(most.reshape(-1), cell, weight)
    index = Index(terms, idf, kept["doc_id"].to_numpy(dtype=np.int64), kept["toxic"].to_numpy(dtype=np.int64),
                  cuts.astype(np.int32), example, weight, most, prior, 0.3)
    by_example = np.argsort(example, kind="stable")
    ends = np.cumsum(lengths)
    left_out = []
    for i in range(0, len(kept), max(len(kept) // 1000, 1)):
        own = by_example[ends[i] - lengths[i]:ends[i]]
        left_out.append((index.toxic[i], *nearest(index, term[own], weight[own], k, leave=i)))
    error = lambda w: sum((y - _votes(index, p, c, w)) ** 2 for y, p, c in left_out)
    return index._replace(prior_weight=min((0.1, 0.2, 0.4, 0.8, 1.6), key=error))


def _score(texts: pa.Array, index: Index, k: int) -> pa.Array:
    scores, evidence = [], []
    for i, j, words in word_slices(texts, ALPHANUMERIC):
        row, term, weight = _vectors(words, index.terms, index.idf)
        cuts = np.searchsorted(row, np.arange(j - i + 1))
        for a, b in zip(cuts, cuts[1:]):
            places, cosines = nearest(index, term[a:b], weight[a:b], k) if b > a else (np.zeros(0, dtype=np.int64), np.zeros(0))
            scores.append(_votes(index, places, cosines, index.prior_weight))
            evidence.append([{"example": int(index.examples[p]), "cosine": float(c), "toxic": int(index.toxic[p])}
                             for p, c in zip(places, cosines)])
    return pa.StructArray.from_arrays(
        [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.struct(
            [("example", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))], names=["score", "neighbours"])


def score(docs: DataFrame, index: Index, k: int = 15, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add the struct column ``to``: score (0 to 1), and the neighbours that it rests on.

    Null and empty texts, and texts without any of the index's terms, get the share of toxic
    examples and no neighbours.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return docs.withColumn(to, F.arrow_udf(lambda t: _score(t, shared.value, k), SCORED)(F.col(text)))


def is_toxic(found: Column, least: float) -> Column:
    """Whether a result of ``score`` reaches ``least`` and has a toxic neighbour.  Without one the score
    only tells how many examples are toxic, which says nothing about the text."""
    return (found["score"] >= least) & F.exists(found["neighbours"], lambda n: n["toxic"] > 0)
