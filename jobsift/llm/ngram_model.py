"""A bigram language model whose counts live in a log-frequency Bloom filter.

Counts of word pairs are quantised on a logarithmic scale.  A pair with level q is
put in the filter q times, as (pair, 1) to (pair, q); a look-up asks for one level
after the other until one is missing, so a count costs a few bits and no pair is
stored.  Rare levels are rare, and a wrong answer is more likely to be small than
large.  The filter has one segment for each bucket of pairs, built where the pair's
counts meet, with the same number of bits for each entry however many there are.

Single words have exact counts.  Both tables are broadcast in parts of at most
``max_part_bytes``, each with the words or pairs of its own buckets.  A task looks up many
texts at once, in one part after the other, so it holds one part at a time however large
the tables are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.packing import bucket_count, by_bucket, pack, packed_rows, unpack, unpacked
from jobsift.llm.words import SPACED, Words, mix, word_slices

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
PROBES = 4
CLASSES = 16                # of words by count, each four times as frequent as the one before
DISCOUNT = 0.75             # occurrences of every pair that are left to pairs not in the filter
TASK_TOKENS = 1_500_000     # tokens that a task counts before it sends them
LOOKUP_TOKENS = 500_000     # tokens whose counts a task looks up together, beside a part of the table


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then one end for each row), of the pairs that they form with
    the token before them, and each row's first token."""
    first = words.first + np.arange(len(words.first))
    tokens = np.empty(first[-1], dtype=np.uint64)
    tokens[first[1:] - 1] = END
    inner = np.ones(len(tokens), dtype=bool)
    inner[first[1:] - 1] = False
    tokens[inner] = words.hashes(lower=True)
    before = np.append(START, tokens[:-1])
    before[first[:-1]] = START
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), first


def _counts(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of a task's tokens and pairs, sent to their buckets (pairs as -1 - bucket)."""
    held, n = [], 0

    def send() -> pa.RecordBatch:
        rows = []
        for kind in (0, 1):
            keys, counts = np.unique(np.concatenate([h[kind] for h in held]), return_counts=True)
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            rows += by_bucket(-1 - bucket if kind else bucket, keys=keys, counts=counts)
        return packed_rows(rows, ["keys", "counts"])

    for batch in batches:
        for _, _, words in word_slices(batch.column(0), SPACED):
            held.append(tokens_of(words)[:2])
            n += len(held[-1][0])
            if n >= TASK_TOKENS:
                yield send()
                held, n = [], 0
    if held:
        yield send()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _level(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: level 1 for a count of 1, then two levels for each doubling."""
    return np.maximum(np.floor(2 * np.log2(counts) + 1e-9).astype(np.int64), 1)


def _sum_bucket(table: pa.Table, bits_per_entry: float) -> pa.Table:
    """A bucket of words with their counts, or of pairs as a segment of the filter."""
    bucket = table["bucket"][0].as_py()
    x = unpacked(table, keys=np.uint64, counts=np.int64)
    keys, counts = _summed(x["keys"], x["counts"])
    n, total = len(keys), int(counts.sum())
    if bucket < 0:
        keys, counts = _segment(keys, counts, bits_per_entry), b""
    else:
        keys, counts = pack(keys), pack(counts)
    return pa.table({"bucket": pa.array([bucket], pa.int32()), "keys": [keys], "counts": [counts],
                     "n": [n], "total": [total]})


# ---------------------------------------------------------------- the filter

def _probe(keys: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of (key, level) in its segment and the step to the next, before reduction."""
    h = mix(keys + np.uint64(0xD1342543DE82EF95) * np.asarray(level, dtype=np.uint64))
    return h, mix(h) | np.uint64(1)


def _segment(keys: np.ndarray, counts: np.ndarray, bits_per_entry: float) -> bytes:
    levels = _level(counts)
    keys = np.repeat(keys, levels)
    level = np.arange(len(keys)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    bits = np.zeros(64 * (int(len(keys) * bits_per_entry) // 64 + 1), dtype=bool)
    place, step = _probe(keys, level)
    for i in range(PROBES):
        bits[(place + step * np.uint64(i)) % np.uint64(len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


class Filter:
    """Quantised counts of keys, by membership probes."""

    def __init__(self, rows: list, buckets: int):
        self.sizes = np.ones(buckets, dtype=np.uint64)      # in bits; buckets without a segment are not asked for
        self.starts = np.zeros(buckets, dtype=np.uint64)
        own = [r["bucket"] for r in rows]
        self.sizes[own] = [8 * len(r["keys"]) for r in rows]
        self.starts[own] = np.cumsum(self.sizes[own]) - self.sizes[own]
        self.data = np.frombuffer(b"".join(r["keys"] for r in rows), dtype=np.uint8)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """About how often each key was counted (exactly up to 3); 0 for keys that were not."""
        level = np.zeros(len(keys), dtype=np.int64)
        at, asked = np.arange(len(keys)), 1
        while len(at):
            segment = (keys[at] % np.uint64(len(self.sizes))).astype(np.int64)
            place, step = _probe(keys[at], asked)
            for i in range(PROBES):
                bit = (place + step * np.uint64(i)) % self.sizes[segment] + self.starts[segment]
                there = self.data[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                at, segment, place, step = at[there], segment[there], place[there], step[there]
            level[at] = asked
            asked += 1
        return np.where(level > 3, 2 ** ((level + 0.4) / 2), level)


# ---------------------------------------------------------------- tables in parts

class Counts:
    """Exact counts of keys."""

    def __init__(self, rows: list):
        keys = np.concatenate([unpack(r["keys"], np.uint64) for r in rows])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.counts = np.concatenate([unpack(r["counts"], np.int64) for r in rows])[order]

    def count(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


class Parts(NamedTuple):
    """Counts of keys, in broadcast parts that have some of the buckets each."""

    part: np.ndarray            # the one that has each bucket, -1 for empty buckets
    shared: list[Broadcast]

    def count(self, keys: np.ndarray) -> np.ndarray:
        keys, at = np.unique(keys, return_inverse=True)
        part = self.part[keys % np.uint64(len(self.part))]
        counts = np.zeros(len(keys))
        for i, shared in enumerate(self.shared):
            own = np.flatnonzero(part == i)
            if len(own):
                counts[own] = shared.value.count(keys[own])
                if getattr(shared, "_path", None):
                    del shared._value       # read again from its file for the next texts
        return counts[at]

    def destroy(self) -> None:
        for shared in self.shared:
            shared.destroy()


def _in_parts(rows: DataFrame, buckets: int, build: Callable, max_part_bytes: int) -> Parts:
    """Broadcast what ``build`` makes of the rows (bucket, keys, counts), as many at a time as have
    ``max_part_bytes`` together.  The driver holds one part at a time too."""
    parts = Parts(np.full(buckets, -1), [])
    held, size = [], 0

    def send():
        parts.part[[r["bucket"] for r in held]] = len(parts.shared)
        parts.shared.append(rows.sparkSession.sparkContext.broadcast(build(held)))

    for row in rows.toLocalIterator():
        more = len(row["keys"]) + len(row["counts"])
        if held and size + more > max_part_bytes:
            send()
            held, size = [], 0
        held.append(row)
        size += more
    if held:
        send()
    return parts


class Model(NamedTuple):
    words: Parts
    pairs: Parts
    total: int                  # training tokens
    distinct: int

    def log10(self, pair: np.ndarray, first: np.ndarray, counts: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every token, from the counts of its pair and its own: log10 of its probability after the
        one before it, where that pair is in the filter, and else of its own; whether the pair is; the
        share of the pair's count that its discount leaves to others; and the class of the token before
        it.  Tokens whose pair is missing also get the weight that their class leaves to such pairs,
        which is known once all texts are read."""
        before = np.append(0, counts[:-1])
        before[first[:-1]] = counts[first[1:] - 1]      # as many texts begin as end
        pair = np.minimum(pair, np.minimum(before, counts))
        there = pair > 0
        alone = (counts + 1) / (self.total + self.distinct + 1)
        chance = np.where(there, np.maximum(pair - DISCOUNT, 0.1) / np.maximum(before, 1), alone)
        kind = np.minimum(np.log2(before + 1) / 2, CLASSES - 1).astype(np.int64)
        return np.log10(chance), there, np.where(there, DISCOUNT / np.maximum(pair, 1), 0), kind


def _score(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        for i, j, words in word_slices(batch.column(1), SPACED):
            held.append((batch.column(0)[i:j], *tokens_of(words)))
            n += len(held[-1][1])
            if n >= LOOKUP_TOKENS:
                yield from _score_slices(held, model)
                held, n = [], 0
    if held:
        yield from _score_slices(held, model)


def _score_slices(held: list[tuple], model: Model) -> Iterator[pa.RecordBatch]:
    """Scores of slices of texts (ids, tokens, pairs, first), whose counts are looked up together."""
    words = model.words.count(np.concatenate([h[1] for h in held]))
    pairs = model.pairs.count(np.concatenate([h[2] for h in held]))
    end = 0
    for ids, tokens, _, first in held:
        start, end = end, end + len(tokens)
        counts = words[start:end]
        add = lambda x: np.add.reduceat(x, first[:-1])
        logs, there, share, kind = model.log10(pairs[start:end], first, counts)
        cell = np.repeat(np.arange(len(ids)), np.diff(first)) * CLASSES + kind
        table = lambda of: np.bincount(cell, of, len(ids) * CLASSES).astype(np.float32).reshape(-1, CLASSES)
        kinds = np.hstack([table(~there), table(there), table(share)])
        yield pa.record_batch([
            ids, pa.array(np.diff(first)), pa.array(add((counts > 0).astype(np.int64))),
            pa.array(add(np.log10(counts + 1))), pa.array(add(logs)),
            pa.array(list(kinds), pa.list_(pa.float32()))],
            names=["id", "n_tokens", "n_known", "logs", "score", "kinds"])


def score(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
          bits_per_entry: float = 10, max_part_bytes: int = 128 << 20) -> DataFrame:
    """Log probabilities of all texts under a model of the rows where ``training`` holds.

    Words end at ASCII white space, A-Z are lower-cased, and every text ends with one more token.
    Returns for each row: doc_id, trained (the value of ``training``), n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (log10 by add-one smoothed single words) and score
    (log10 by the bigram model).  Null and empty texts are one token.

    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("trained"))
    counts = rows.where("trained").select("text").mapInArrow(
        lambda b: _counts(b, buckets), "bucket int, keys binary, counts binary").groupBy("bucket").applyInArrow(
        lambda t: _sum_bucket(t, bits_per_entry),
        "bucket int, keys binary, counts binary, n long, total long").checkpoint()
    singles = counts.where("bucket >= 0")
    totals = singles.agg(F.sum("n"), F.sum("total")).first()
    distinct, total = (x or 0 for x in totals)

    words = _in_parts(singles.select("bucket", "keys", "counts"), buckets, Counts, max_part_bytes)
    pairs = _in_parts(counts.where("bucket < 0").select((-1 - F.col("bucket")).alias("bucket"), "keys", "counts"),
                      buckets, lambda held: Filter(held, buckets), max_part_bytes)
    model = Model(words, pairs, total, distinct)

    scored = rows.select(F.struct("id", "trained").alias("id"), "text").mapInArrow(
        lambda b: _score(b, model),
        f"id struct<id:{docs.schema[doc_id].dataType.simpleString()},trained:boolean>, n_tokens long, "
        "n_known long, logs double, score double, kinds array<float>").checkpoint()
    words.destroy()
    pairs.destroy()
    left = _left_to_others(scored.where("id.trained"))
    return scored.select(
        F.col("id.id").alias("doc_id"), F.col("id.trained").alias("trained"), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.aggregate(
            F.zip_with(F.slice("kinds", 1, CLASSES), F.array(*map(F.lit, left)), lambda n, x: n * x),
            F.lit(0.0), lambda a, b: a + b)).alias("score"))


def _left_to_others(scored: DataFrame) -> list[float]:
    """For each class of words, log10 of the share of what follows them that is left to pairs not in
    the filter: what has no pair there, and the discounts of what has."""
    sums = np.zeros(3 * CLASSES)
    for k, n in scored.select(F.posexplode("kinds").alias("k", "n")).groupBy("k").agg(F.sum("n")).collect():
        sums[k] = n
    missing, there, discounts = sums.reshape(3, CLASSES)
    return np.log10(np.maximum(missing + discounts, 0.5) / np.maximum(missing + there, 0.5)).tolist()
