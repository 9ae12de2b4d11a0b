"""Removal of passages that an earlier document already has.

Seed and extend: every stretch of ``min_words`` words holds an anchor, the run of
``seed_words`` words with the smallest hash in it (winnowing), and equal stretches
hold equal anchors.  So documents are joined on anchors alone: one bucket gets all
occurrences of an anchor.  There a match is extended from the anchor to the left and
to the right, as far as the stretches across it agree, and what overlaps is merged
into maximal repeats when the text is cut.

A passage that a third of all documents share would send them all to one bucket.
Each task therefore first settles what repeats among its own documents and sends an
anchor's stretch only for the smallest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.packing import bucket_count, by_bucket, packed_rows, unpacked
from jobsift.llm.words import SPACED, ids_of, mix, run_starts, runs_hash, word_slices

FIELDS = {"docs": np.int64, "starts": np.int32, "lengths": np.uint8, "hashes": np.uint64}
SCHEMA = "bucket int, docs binary, starts binary, lengths binary, hashes binary"
TASK_WORDS = 1_500_000      # words that a task compares among themselves before it sends them


def _anchors(hashes: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """For each stretch that begins at ``at``: where the smallest of its ``reach`` seeds is."""
    best, place = hashes[at], at.copy()
    for i in range(1, reach):
        other = hashes[at + i]
        smaller = other < best
        best = np.where(smaller, other, best)
        place[smaller] = at[smaller] + i
    return place


def _as_runs(docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray, cut: np.ndarray) -> dict:
    """Stretches that follow each other in a document as (doc, first start, how many), with the
    sum of their hashes; ``cut`` begins a new run wherever it changes."""
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (np.diff(docs) != 0) | (np.diff(starts) != 1) | (np.diff(cut) != 0)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(docs)))
    sums = np.add.reduceat(hashes, first) if len(first) else hashes
    return {"docs": docs[first], "starts": starts[first].astype(np.int32), "lengths": lengths,
            "hashes": sums}


def _in_earlier(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries have an equal hash in a smaller document."""
    order = np.argsort(hashes, kind="stable")
    by_hash = hashes[order]
    first = np.flatnonzero(np.append(True, by_hash[1:] != by_hash[:-1])) if len(order) else order
    smallest = np.minimum.reduceat(docs[order], first) if len(first) else docs
    later = np.zeros(len(docs), dtype=bool)
    later[order] = docs[order] > np.repeat(smallest, np.diff(np.append(first, len(docs))))
    return later


def _settled(runs: dict, buckets: int) -> list[tuple[int, dict]]:
    """Rows with repeats found, addressed to the buckets of their documents (as -1 - bucket)."""
    return [(-1 - b, a) for b, a in by_bucket(runs["docs"] % buckets, **runs)]


def _send(docs, texts_first, hashes, min_words, seed_words, buckets) -> pa.RecordBatch:
    at = run_starts(texts_first, min_words)
    seeds = runs_hash(hashes, seed_words)
    anchor = _anchors(seeds, at, min_words - seed_words + 1)
    stretch = runs_hash(hashes, min_words)[at]
    rows_first = texts_first[:-1]
    row = np.searchsorted(texts_first, at, side="right") - 1
    doc, start = docs[row], at - rows_first[row]
    later = _in_earlier(doc, stretch)
    rows = _settled(_as_runs(doc[later], start[later], stretch[later], anchor[later]), buckets)
    sent = np.flatnonzero(~later)
    bucket = (mix(seeds[anchor[sent]]) % np.uint64(buckets)).astype(np.int32)
    for b, a in by_bucket(bucket, at=sent):
        i = a["at"]
        runs = _as_runs(doc[i], start[i], stretch[i], anchor[i])
        rows.append((b, runs | {"hashes": stretch[i]}))
    for _, a in rows:
        a["lengths"] = a["lengths"].astype(np.uint8)
    return packed_rows(rows, list(FIELDS))


def _occurrences(batches: Iterable[pa.RecordBatch], min_words: int, seed_words: int, buckets: int
                 ) -> Iterator[pa.RecordBatch]:
    docs, hashes, firsts, held = [], [], [np.zeros(1, dtype=np.int64)], 0

    def send() -> pa.RecordBatch:
        return _send(np.concatenate(docs), np.concatenate(firsts), np.concatenate(hashes),
                     min_words, seed_words, buckets)

    for batch in batches:
        ids = ids_of(batch.column(0))
        for i, j, words in word_slices(batch.column(1), SPACED):
            docs.append(ids[i:j])
            hashes.append(words.hashes())
            firsts.append(words.first[1:] + held)
            held += len(words.start)
            if held >= TASK_WORDS:
                yield send()
                docs, hashes, firsts, held = [], [], [np.zeros(1, dtype=np.int64)], 0
    if held:
        yield send()


def _extend(table: pa.Table, buckets: int) -> pa.Table:
    """All occurrences of a bucket's anchors: which stretches across them an earlier document has."""
    bucket = table["bucket"][0].as_py()
    x = unpacked(table, **FIELDS)
    if bucket < 0:
        return pa.Table.from_batches([packed_rows([(-1 - bucket, x)], list(FIELDS))])
    lengths = x["lengths"].astype(np.int64)
    run = np.repeat(np.arange(len(lengths)), lengths)
    within = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    doc, start = x["docs"][run], x["starts"][run] + within
    later = _in_earlier(doc, x["hashes"])
    runs = _as_runs(doc[later], start[later], x["hashes"][later], run[later])
    runs["lengths"] = runs["lengths"].astype(np.uint8)
    return pa.Table.from_batches([packed_rows(list(by_bucket(runs["docs"] % buckets, **runs)),
                                              list(FIELDS))])


def _cut(docs: pa.Table, repeats: pa.Table, min_words: int) -> pa.Table:
    """Texts of a bucket without the words that its repeats cover."""
    x = unpacked(repeats, **FIELDS)
    order = np.argsort(x["docs"], kind="stable")
    x = {k: a[order] for k, a in x.items()}
    docs = docs.combine_chunks()
    ids, texts = ids_of(docs["doc"].combine_chunks()), docs["text"].combine_chunks()
    counts, removed, kept = [], [], []
    for i, j, words in word_slices(texts, SPACED):
        low, high = (np.searchsorted(x["docs"], ids[i:j], side=s) for s in ("left", "right"))
        n = high - low
        row = np.repeat(np.arange(j - i), n)
        repeat = np.arange(len(row)) + np.repeat(low - (np.cumsum(n) - n), n)
        start = words.first[row] + x["starts"][repeat]
        end = start + x["lengths"][repeat]
        # Rows may share an id: a repeat holds for the text that has its words at its place.
        inside = end + min_words - 1 <= words.first[row + 1]
        start, end, repeat = start[inside], end[inside], repeat[inside]
        sums = np.append(np.uint64(0), np.cumsum(runs_hash(words.hashes(), min_words)))
        same = sums[end] - sums[start] == x["hashes"][repeat] if len(start) else inside[:0]
        change = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(change, start[same], 1)
        np.add.at(change, end[same] + min_words - 1, -1)
        keep = np.cumsum(change)[:-1] == 0
        total = np.append(0, np.cumsum(keep))
        counts.append(words.per_row)
        removed.append(words.per_row - np.diff(total[words.first]))
        data = words.data.tobytes()
        for r in range(j - i):
            own = data[words.bounds[r]:words.bounds[r + 1]].split()
            if removed[-1][r]:
                own = [own[k] for k in np.flatnonzero(keep[words.first[r]:words.first[r + 1]])]
            kept.append(b" ".join(own))
    whole = lambda parts: pa.array(np.concatenate([*parts, np.zeros(0, dtype=np.int64)]), pa.int64())
    return pa.table({"doc_id": docs["doc_id"], "n_words": whole(counts), "n_removed": whole(removed),
                     "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = 13, seed_words: int = 4) -> DataFrame:
    """Cut words covered by ``min_words`` words in a row that a document of smaller id has too.

    Returns, for each row of ``docs``: doc_id, n_words, n_removed and kept_text (the words left,
    joined by one space).  Words are separated by ASCII white space.  Repeats are judged on the
    input, so copies lose all but their first text; equal ids are not earlier than each other, and
    a null id comes after every other.  Null and empty texts have no words.  Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sent = rows.mapInArrow(lambda b: _occurrences(b, min_words, seed_words, buckets), SCHEMA)
    repeats = sent.groupBy("bucket").applyInArrow(lambda t: _extend(t, buckets), SCHEMA)
    doc = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    rows = rows.withColumns({"doc": doc, "bucket": F.pmod(doc, F.lit(buckets)).cast("int")})
    return rows.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(
        lambda d, r: _cut(d, r, min_words),
        "doc_id long, n_words long, n_removed long, kept_text string")
