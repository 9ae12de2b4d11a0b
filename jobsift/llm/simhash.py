"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Copies share a fingerprint and become one class first.  Classes are searched by the
generalised pigeonhole principle: the 64 bits are cut into groups, and two
fingerprints within ``d`` bits agree in at least one group to within that group's
threshold, if the thresholds add up to ``d - groups + 1``.  Bits that tend to be equal
together go to the same group, and dynamic programming deals the thresholds so that
the counted candidates are fewest; a group that would yield many gets none.

Candidates are verified where they meet, in one bucket for each value of a group, and
leave it as links to the smallest of those they are connected to, never as all pairs.
A value that many fingerprints share is split by the same principle: whoever agrees
there within ``d`` bits also agrees exactly in one of ``d + 1`` parts of the other bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.components import components, roots_of
from jobsift.llm.packing import bucket_count, by_bucket, packed_rows, unpacked
from jobsift.llm.words import LOWER, SPACED, mix, word_slices

GROUPS, WIDTH = 4, 16
CROWD = 2_000               # fingerprints with one value of a group, beyond which it is split


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """The bits set in over half of the 64-bit hashes."""
    if not len(shingles):
        return np.uint64(0)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(shingles), 1 << 16):
        bits = np.unpackbits(shingles[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += np.add.reduce(bits.reshape(-1, 64), dtype=np.uint32)
    return np.packbits(2 * ones > len(shingles), bitorder="little").view(np.uint64)[0]


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    digest = xxhash.xxh64_intdigest
    found = np.zeros(len(texts), dtype=np.uint64)
    for i, j, words in word_slices(texts, SPACED):
        lowered = LOWER[words.data].tobytes()
        for r in range(j - i):
            # Joined by one space, a shingle is a piece of the text from word start to word end.
            own = lowered[words.bounds[r]:words.bounds[r + 1]].split()
            joined = b" ".join(own)
            lengths = words.end[words.first[r]:words.first[r + 1]] - words.start[words.first[r]:words.first[r + 1]]
            ends = np.cumsum(lengths + 1) - 1
            starts = (ends - lengths)[:max(len(own) - shingle_words + 1, min(len(own), 1))]
            ends = ends[min(shingle_words, len(own)) - 1:] if len(own) else ends
            hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())]
            found[i + r] = fingerprint(np.array(hashes, dtype=np.uint64))
    return pa.array(found.view(np.int64))


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, text: str = "text",
                     to: str = "fingerprint") -> DataFrame:
    """Add the SimHash of a text's shingles as a long: words between ASCII white space, A-Z
    lower-cased, ``shingle_words`` in a row (all, if fewer) and repeats counted.  Null and empty
    texts give 0."""
    simhash = F.arrow_udf(lambda texts: _fingerprints(texts, shingle_words), "long")
    return docs.withColumn(to, simhash(F.col(text)))


# ---------------------------------------------------------------- groups of bits

def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, and each bit, in one row for a task."""
    together = np.zeros((64, 64), dtype=np.int64)
    n = 0
    for batch in batches:
        values = batch.column(0).to_numpy()
        for i in range(0, len(values), 1 << 16):
            bits = np.unpackbits(values[i:i + (1 << 16)].view(np.uint8), bitorder="little")
            bits = bits.reshape(-1, 64).astype(np.float32)
            together += (bits.T @ bits).astype(np.int64)
        n += len(values)
    yield pa.record_batch([pa.array([n]), pa.array([together.ravel().tolist()])], names=["n", "together"])


def group_bits(n: int, together: np.ndarray) -> list[list[int]]:
    """Four groups of 16 bits; each takes, one by one, the free bit most correlated with it."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for _ in range(GROUPS):
        group = [min(free, key=lambda b: (abs(share[b] - 0.5), b))]
        free.remove(group[0])
        while len(group) < WIDTH:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def values_of(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The ``bits`` of each fingerprint as one number."""
    out = np.zeros(len(fingerprints), dtype=np.uint64)
    for i, b in enumerate(bits):
        out |= (fingerprints >> np.uint64(b) & np.uint64(1)) << np.uint64(i)
    return out


def within(width: int, distance: int) -> np.ndarray:
    """All masks of ``width`` bits with at most ``distance`` set."""
    masks = np.arange(1 << width, dtype=np.uint64)
    return masks[np.bitwise_count(masks) <= distance]


def deal_thresholds(counts: np.ndarray, distance: int) -> list[int]:
    """Thresholds (-1: not searched) that add up to ``distance - groups + 1`` with the fewest
    candidates.  ``counts[g, v]``: fingerprints with value ``v`` in group ``g``."""
    most = max(distance - len(counts) + 1 + len(counts), 0)
    cost = np.zeros((len(counts), most + 1))
    index = np.arange(counts.shape[1], dtype=np.uint64)
    for g, of in enumerate(counts.astype(float)):
        for t in range(min(most, 3)):
            masks = within(WIDTH, t)
            cost[g, t + 1] = sum(of @ of[index ^ m] for m in masks) + len(masks) * of.sum()
        cost[g, 4:] = np.inf
    # best[s]: cheapest way for the groups so far to spend s, counted as threshold + 1
    best = {0: (0.0, [])}
    for row in cost:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (price, dealt) in best.items():
            for t in range(most + 1 - spent):
                option = price + row[t], [*dealt, t - 1]
                if spent + t not in after or option < after[spent + t]:
                    after[spent + t] = option
        best = after
    return best[distance + 1][1]


# ---------------------------------------------------------------- candidates

def _signatures(batches, groups, thresholds, crowded, distance, buckets) -> Iterator[pa.RecordBatch]:
    """Sends each fingerprint to the values of its groups: its own, as a resident, and those
    within the threshold, as a visitor."""
    for batch in batches:
        own = batch.column(0).to_numpy().view(np.uint64)
        for i in range(0, len(own), 1 << 16):
            part, keys, kinds, sent = own[i:i + (1 << 16)], [], [], []
            for g, (bits, threshold) in enumerate(zip(groups, thresholds)):
                values = values_of(part, bits)
                rest = [b for b in range(64) if b not in bits]
                splits = [rest[k::distance + 1] for k in range(distance + 1)]
                for mask in within(WIDTH, threshold) if threshold >= 0 else ():
                    key = values ^ mask | np.uint64(g << WIDTH)
                    busy = np.isin(key, crowded)
                    for k, split in enumerate(splits):
                        at = np.flatnonzero(busy)
                        keys.append(mix(mix(key[at]) + values_of(part[at], split) * np.uint64(8) + np.uint64(k)))
                        sent.append(part[at])
                        kinds.append(np.full(len(at), mask != 0))
                    keys.append(mix(key[~busy]))
                    sent.append(part[~busy])
                    kinds.append(np.full(int((~busy).sum()), mask != 0))
            key = np.concatenate(keys)
            yield packed_rows(list(by_bucket((key % np.uint64(buckets)).astype(np.int32), keys=key,
                                             prints=np.concatenate(sent),
                                             visits=np.concatenate(kinds).astype(np.uint8))),
                              ["keys", "prints", "visits"])


def _verify(table: pa.Table, distance: int) -> pa.Table:
    """Links between fingerprints that meet under a key and differ in at most ``distance`` bits."""
    x = unpacked(table, keys=np.uint64, prints=np.uint64, visits=np.uint8)
    order = np.lexsort((x["visits"], x["keys"]))          # residents before visitors
    keys, prints, visits = (x[k][order] for k in ("keys", "prints", "visits"))
    nodes, node = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    left = np.flatnonzero(visits == 0)
    step = 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        apart = near[root[node[near]] != root[node[near + step]]]
        if len(apart):
            merged = roots_of(len(nodes), np.concatenate([node[apart], np.arange(len(nodes))]),
                              np.concatenate([node[apart + step], root]))
            root = merged
        step += 1
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"a": nodes[linked].view(np.int64), "b": nodes[root[linked]].view(np.int64)})


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of the long column ``fingerprint`` within
    ``distance`` bits of each other, directly or through others."""
    spark = prints.sparkSession
    buckets = bucket_count(spark)
    totals = prints.select("fingerprint").mapInArrow(_statistics, "n long, together array<long>")
    totals = totals.select("n", F.posexplode("together")).groupBy("pos").agg(F.sum("n"), F.sum("col"))
    rows = sorted(map(tuple, totals.collect()))           # 64 * 64 sums
    groups = group_bits(rows[0][1] if rows else 0, np.array([r[2] for r in rows] or [0] * 4096).reshape(64, 64))
    counts = np.zeros((GROUPS, 1 << WIDTH), dtype=np.int64)
    for g, v, n in _value_counts(prints, groups).toLocalIterator():     # at most 4 * 2**16 counts
        counts[g, v] = n
    thresholds = deal_thresholds(counts, distance)
    crowded = np.concatenate([np.flatnonzero(c > CROWD) | g << WIDTH for g, c in enumerate(counts)])
    sent = prints.select("fingerprint").mapInArrow(
        lambda b: _signatures(b, groups, thresholds, crowded.astype(np.uint64), distance, buckets),
        "bucket int, keys binary, prints binary, visits binary")
    return sent.groupBy("bucket").applyInArrow(lambda t: _verify(t, distance), "a long, b long")


def _value_counts(prints: DataFrame, groups: list[list[int]]) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((GROUPS, 1 << WIDTH), dtype=np.int64)
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for g, bits in enumerate(groups):
                found[g] += np.bincount(values_of(own, bits).astype(np.int64), minlength=1 << WIDTH)
        g, v = np.nonzero(found)
        yield pa.record_batch([pa.array(g), pa.array(v), pa.array(found[g, v])], names=["g", "v", "n"])

    return prints.select("fingerprint").mapInArrow(count, "g long, v long, n long").groupBy(
        "g", "v").agg(F.sum("n"))


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, root) of every distinct value of column ``fingerprint``."""
    classes = prints.select("fingerprint").distinct().checkpoint()
    found = components(links(classes, distance))
    return classes.join(found, classes["fingerprint"] == found["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, distance: int = 4, shingle_words: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row: the smallest id that it reaches
    over fingerprints that differ in at most ``distance`` bits.

    Texts without words have fingerprint 0 and are linked like any other.  A null id is never a
    component's id, unless all of the component are null.  Other columns are not read.
    """
    prints = with_fingerprint(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                          F.col(text).alias("text")), shingle_words)
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    classes = _components(prints, distance)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(classes, "fingerprint")
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, distance: int = 4, shingle_words: int = 4, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The rows of a stored table without near-duplicates: of every component the row with the
    smallest id (null last) stays, and of equal ids one."""
    # Rows are numbered by their place in the stored files, so equal rows can be told apart.
    row = "row_in_files"
    while row.lower() in map(str.lower, docs.columns):
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    prints = with_fingerprint(numbered.select(F.col(row).alias("row"), F.col(doc_id).alias("id"),
                                              F.col(text).alias("text")), shingle_words)
    prints = prints.select("row", "id", "fingerprint").checkpoint()
    kept = prints.join(_components(prints, distance), "fingerprint").groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias(row))
    return numbered.join(kept.select(row), row, "left_semi").select(*docs.columns)
