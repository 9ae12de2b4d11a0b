"""Benchmark items inside documents: word-exact passages of evaluation texts.

A prefix-filtered set join.  An item's window is the set of its shingles, and a
document contains the window only if it contains all of them, so one necessary
shingle, the rarest in the corpus, is enough to find every candidate.  Counting how
often documents have each shingle of the items gives the order of rarity.  Where a
document has a window's rarest shingle, the shingle's place fixes where the window
would begin; it must fit between the document's ends, and its words are then
compared one by one.

Items are sent to the tasks in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import ALPHANUMERIC, find_words, runs_hash, texts_of, word_slices

SHINGLE = 3
BLOCK_BYTES = 16 << 20      # text of items sent to the tasks at once
SLOTS = 1 << 20

HITS = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"


class Windows(NamedTuple):
    """Windows of items: the hashes of their words (rows padded by 0), lengths and item ids."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def windows_of(ids: list, texts: list[str], size: int) -> Windows:
    """Every ``size`` words in a row of each text; one shorter window for a shorter text."""
    found = find_words(*texts_of(pa.array(texts, pa.string())), ALPHANUMERIC)
    hashes = np.append(found.hashes(lower=True), np.zeros(size, dtype=np.uint64))
    n = found.per_row
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    item = np.repeat(np.arange(len(n)), count)
    start = found.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    lengths = np.minimum(n[item], size)
    words = hashes[start[:, None] + np.arange(size)] * (np.arange(size) < lengths[:, None])
    return Windows(words, lengths, item)


def _shingles(windows: Windows, length: int) -> dict[int, np.ndarray]:
    """Windows of one length as (shingle size, hash of each shingle)."""
    size = min(SHINGLE, length)
    rows = windows.words[windows.lengths == length][:, :length]
    return size, np.stack([runs_hash(rows[:, i:i + size].ravel(), size)[::size]
                           for i in range(length - size + 1)], axis=1)


class Lookup:
    """Finds which of many hashes are in a set: a table of bits first, then a binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bits = np.zeros(SLOTS, dtype=bool)
        self.bits[self.keys & np.uint64(SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the set, and each one's place in ``keys``."""
        at = np.flatnonzero(self.bits[hashes & np.uint64(SLOTS - 1)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        good = self.keys[place] == hashes[at] if len(self.keys) else place < 0
        return at[good], place[good]


def _rarity(docs: DataFrame, text: str, wanted: dict[int, Lookup]) -> dict[int, np.ndarray]:
    """How often the documents have each shingle that the items have, by shingle size."""
    def count(batches):
        total = {size: np.zeros(len(x.keys), dtype=np.int64) for size, x in wanted.items()}
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), ALPHANUMERIC):
                hashes = words.hashes(lower=True)
                for size, x in wanted.items():
                    total[size] += np.bincount(x.find(runs_hash(hashes, size))[1], minlength=len(x.keys))
        for size, n in total.items():
            at = np.flatnonzero(n)
            yield pa.record_batch([pa.array(np.full(len(at), size)), pa.array(at), pa.array(n[at])],
                                  names=["size", "at", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "size long, at long, n long")
    out = {size: np.zeros(len(x.keys), dtype=np.int64) for size, x in wanted.items()}
    for size, at, n in counted.groupBy("size", "at").agg(F.sum("n")).collect():   # one row a shingle
        out[size][at] = n
    return out


class Index(NamedTuple):
    """For one window length: necessary shingles, and the windows that each one stands for."""

    size: int
    length: int
    lookup: Lookup
    first: np.ndarray       # windows of key k are first[k]:first[k + 1]
    offset: np.ndarray      # of the necessary shingle in its window
    words: np.ndarray
    items: np.ndarray


def _indexes(docs: DataFrame, text: str, windows: Windows) -> list[Index]:
    lengths = sorted(set(windows.lengths.tolist()))
    shingles = {n: _shingles(windows, n) for n in lengths}
    wanted = {size: Lookup(np.concatenate([h.ravel() for s, h in shingles.values() if s == size]))
              for size in {s for s, _ in shingles.values()}}
    rarity = _rarity(docs, text, wanted)
    out = []
    for n in lengths:
        size, hashes = shingles[n]
        seen = rarity[size][np.searchsorted(wanted[size].keys, hashes)]
        offset = np.lexsort((hashes, seen), axis=1)[:, 0]
        rarest = np.take_along_axis(hashes, offset[:, None], axis=1)[:, 0]
        possible = np.flatnonzero(seen.min(axis=1) > 0)     # else some shingle is in no document
        order = possible[np.argsort(rarest[possible], kind="stable")]
        lookup = Lookup(rarest[order])
        out.append(Index(size, n, lookup, np.searchsorted(rarest[order], np.append(lookup.keys, np.uint64(2**64 - 1))),
                         offset[order], windows.words[windows.lengths == n][order, :n],
                         windows.items[windows.lengths == n][order]))
    return out


def _search(texts: pa.Array, indexes: list[Index], names: list[str | None]) -> pa.Array:
    n_words, spans, items = [], [[] for _ in texts], [[] for _ in texts]
    for i, _, found in word_slices(texts, ALPHANUMERIC):
        hashes = found.hashes(lower=True)
        n_words.append(found.per_row)
        hit = []
        for x in indexes:
            at, key = x.lookup.find(runs_hash(hashes, x.size))
            n = x.first[key + 1] - x.first[key]
            at = np.repeat(at, n)
            window = np.arange(len(at)) + np.repeat(x.first[key] - (np.cumsum(n) - n), n)
            start = at - x.offset[window]
            row = np.searchsorted(found.first, at, side="right") - 1
            fits = (start >= found.first[row]) & (start + x.length <= found.first[row + 1])
            start, window, row = start[fits], window[fits], row[fits]
            same = np.ones(len(start), dtype=bool)
            for k in range(x.length):
                same[same] = hashes[start[same] + k] == x.words[window[same], k]
            hit += zip(row[same].tolist(), (start - found.first[row])[same].tolist(),
                       [x.length] * int(same.sum()), x.items[window[same]].tolist())
        for row, start, length, item in sorted(hit):
            own = spans[i + row]
            if own and start <= own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], start + length)
            else:
                own.append({"start": start, "end": start + length})
            if names[item] is not None and names[item] not in items[i + row]:
                items[i + row].append(names[item])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([*n_words, np.zeros(0, dtype=np.int64)])),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
         pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", to: str = "leaks") -> DataFrame:
    """Add to every row what it has of the ``items``, as the struct column ``to``:

    n_words; spans, the runs of words (start, end exclusive) covered by ``window`` words in a row of
    an item (by the whole item, if that is shorter); items, the ids of those items as strings, each
    once.  Words are runs of digits, letters and non-ASCII characters, A-Z taken as a-z.  Null and
    empty texts have no words and items without words are in no document.  An item without an id
    marks its words but is not listed.
    """
    named = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    named = named.where("text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = named.where(part == block).collect()
        indexes = _indexes(docs, text, windows_of([r.id for r in rows], [r.text for r in rows], window))
        shared = docs.sparkSession.sparkContext.broadcast((indexes, [r.id for r in rows]))
        search = F.arrow_udf(lambda t, shared=shared: _search(t, *shared.value), HITS)
        docs = docs.withColumn(found_in := f"{to}_{block}", search(F.col(text)))
        found.append(found_in)
        if blocks > 1:
            docs = docs.checkpoint()        # a block's index leaves the tasks before the next comes
    merged = F.struct(
        F.col(found[0])["n_words"].alias("n_words"),
        _union(F.flatten(F.array(*[F.col(c)["spans"] for c in found]))).alias("spans"),
        F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in found]))).alias("items"))
    return docs.withColumn(to, merged if blocks > 1 else F.col(found[0])).drop(*found)


def _union(spans):
    """Overlapping and touching spans merged, in order."""
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
