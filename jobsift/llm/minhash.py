"""Near-duplicates by SuperMinHash: documents whose shingle sets are largely the same.

A signature has ``SIZE`` places.  Every shingle of a set ranks all places in an order of its own, a
permutation, and takes a place at its rank plus a random fraction; the smallest value stays.  As the
ranks of one shingle are spread evenly over the places, signatures vary less than with independent
hashes.  Shingles draw their places rank by rank, and a document is done as soon as all places are
taken, since later ranks can only be larger: long texts need only the first few ranks.

Documents that agree in a whole band of places belong to one family (union-find), and only families
are verified: a task gets whole texts, counts common shingles by matrix products, and links what is
similar enough.  Equal sets are one node throughout.  A large family is dealt over blocks that share
some of its members, its hubs; those whom this does not connect to the rest then meet every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.components import components, roots_of
from jobsift.llm.packing import bucket_count, by_bucket, packed_rows, unpacked
from jobsift.llm.words import SPACED, mix, run_starts, runs_hash, word_slices

SIZE, BAND = 512, 8         # places of a signature, and of a band
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1 << 21     # of a family that are compared with each other in one task
HUBS = 16                   # members of a large family that go to all of its blocks, on average
EMPTY = np.iinfo(np.uint64).max


def shingle_sets(words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``n`` words in each row, and where each row's begin; a row of
    fewer words has its whole sequence as the only one."""
    hashes, count = words.hashes(lower=True), words.per_row
    at = run_starts(words.first, n)
    found, rows = [runs_hash(hashes, n)[at]], [np.searchsorted(words.first, at, side="right") - 1]
    for fewer in range(1, n):
        row = np.flatnonzero(count == fewer)
        found.append(runs_hash(hashes, fewer)[words.first[row]] + np.uint64(fewer))
        rows.append(row)
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], np.searchsorted(rows[new], np.arange(len(count) + 1))


def digests(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets; 0 for the empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(sets), dtype=np.uint64))
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _place(rank: int, keys: np.ndarray) -> np.ndarray:
    """Which place a shingle ranks at ``rank``: a bijection of 0..SIZE-1 that its four keys choose."""
    place = (keys[0] + np.uint16(rank)) & np.uint16(SIZE - 1)
    for key in keys[1:]:
        place = (place * (key | np.uint16(1)) + (key >> np.uint16(7))) & np.uint16(SIZE - 1)
        place ^= place >> np.uint16(5)
    return place


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set that is not empty, as a row of ``SIZE`` numbers."""
    rows = len(first) - 1
    out = np.full(rows * SIZE, EMPTY)
    row = np.repeat(np.arange(rows), np.diff(first))
    keys = mix(sets + np.uint64(1)).view(np.uint16).reshape(-1, 4).T.copy()
    steps = np.arange(SIZE, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    taken = np.zeros(rows, dtype=np.int64)
    for rank in range(SIZE):
        if not len(sets):
            break
        slot = row * SIZE + _place(rank, keys)
        free = np.flatnonzero(out[slot] == EMPTY)
        slot = slot[free]
        fraction = mix(sets[free] + steps[rank]) >> np.uint64(10)
        np.minimum.at(out, slot, fraction | np.uint64(rank << 54))
        taken += np.bincount(np.unique(slot) // SIZE, minlength=rows)
        if (taken[row] == SIZE).any():
            going_on = taken[row] < SIZE
            sets, row, keys = sets[going_on], row[going_on], keys[:, going_on]
    return out.reshape(rows, SIZE)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    bands = signatures.reshape(len(signatures), -1, BAND)
    keys = np.zeros(bands.shape[:2], dtype=np.uint64)
    for i in range(BAND):
        keys = mix(keys + bands[:, :, i])
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64))


# ---------------------------------------------------------------- steps of a task

def _measured(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, words in word_slices(batch.column(1), SPACED):
            sets, first = shingle_sets(words, n)
            yield pa.record_batch([batch.column(0).slice(i, j - i), pa.array(np.diff(first)),
                                   pa.array(digests(sets, first))], names=["doc_id", "n_shingles", "node"])


def _distinct(batches: Iterable[pa.RecordBatch], n: int):
    """Slices of a task's texts without those whose set it has seen: (texts, nodes, sets, first)."""
    seen = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for i, _, words in word_slices(batch.column(0), SPACED):
            sets, first = shingle_sets(words, n)
            nodes, at = np.unique(digests(sets, first), return_index=True)
            new = ~np.isin(nodes, seen) & (first[at + 1] > first[at])
            nodes, at = nodes[new], at[new]
            seen = np.append(seen, nodes)
            if len(nodes):
                lengths = first[at + 1] - first[at]
                ends = np.cumsum(lengths)
                own = np.arange(ends[-1]) + np.repeat(first[at] - (ends - lengths), lengths)
                yield batch.column(0).take(pa.array(at + i)), nodes, sets[own], np.append(0, ends)


def _joined(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with one of its nodes, and links (a, b) that join the nodes of equal keys."""
    order = np.argsort(keys, kind="stable")
    keys, nodes = keys[order], nodes[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    names, node = np.unique(nodes, return_inverse=True)
    root = roots_of(len(names), node[same], node[same + 1])
    linked = np.flatnonzero(root != np.arange(len(names)))
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first], nodes[first], names[linked], names[root[linked]]


def _banded(batches: Iterable[pa.RecordBatch], n: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The bands of a task's texts, by bucket; texts that it can join itself share a key of their own."""
    def sent(parts: list) -> pa.RecordBatch:
        keys, nodes, a, b = _joined(*map(np.concatenate, zip(*parts)))
        link = mix(a.view(np.uint64) ^ mix(b.view(np.uint64)))
        keys, nodes = np.concatenate([keys, link, link]), np.concatenate([nodes, a, b])
        return packed_rows(list(by_bucket((keys % np.uint64(buckets)).astype(np.int32), keys=keys, nodes=nodes)),
                           ["keys", "nodes"])

    parts, held = [], 0
    for _, nodes, sets, first in _distinct(batches, n):
        keys = band_keys(signatures(sets, first))
        parts.append((keys.ravel(), np.repeat(nodes, keys.shape[1])))
        held += keys.size
        if held > 1 << 21:
            yield sent(parts)
            parts, held = [], 0
    if parts:
        yield sent(parts)


def _met(table: pa.Table) -> pa.Table:
    x = unpacked(table, keys=np.uint64, nodes=np.int64)
    _, _, a, b = _joined(x["keys"], x["nodes"])
    return pa.table({"a": a, "b": b})


def _similar(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets (as places in the list) that share ``percent`` of their union, joined up."""
    sizes = np.array([len(s) for s in sets])
    shingle, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for begin in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [begin, begin + width])
        held = np.zeros((len(sets), min(width, int(shared.sum()) - begin)), dtype=np.float32)
        held[row[low:high], column[low:high] - begin] = 1
        common += held @ held.T
    a, b = [], []
    for i in range(len(sets) - 1):
        both = common[i, i + 1:].astype(np.int64)
        near = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1:] - both))
        a.append(np.full(len(near), i))
        b.append(near + i + 1)
    return np.concatenate([*a, np.zeros(0, dtype=np.int64)]), np.concatenate([*b, np.zeros(0, dtype=np.int64)])


def _verified(table: pa.Table, n: int, percent: int) -> pa.Table:
    """Links between the similar texts of each family in a cell."""
    table = table.combine_chunks().sort_by([("family", "ascending"), ("node", "ascending")])
    family, node = (table[k].to_numpy() for k in ("family", "node"))
    new = np.ones(len(node), dtype=bool)            # several tasks may have sent one node
    new[1:] = (node[1:] != node[:-1]) | (family[1:] != family[:-1])
    texts = table["text"].combine_chunks().filter(pa.array(new))
    family, node = family[new], node[new]
    sets = []
    for i, j, words in word_slices(texts, SPACED):
        found, first = shingle_sets(words, n)
        sets += [found[first[r]:first[r + 1]] for r in range(j - i)]
    a, b = [], []
    cuts = np.flatnonzero(np.diff(family)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(node)]):
        if high - low > 1:
            x, y = _similar(sets[low:high], percent)
            root = roots_of(high - low, x, y)
            linked = np.flatnonzero(root != np.arange(high - low))
            a.append(node[low + linked])
            b.append(node[low + root[linked]])
    none = np.zeros(0, dtype=np.int64)
    return pa.table({"a": np.concatenate([*a, none]), "b": np.concatenate([*b, none])})


# ---------------------------------------------------------------- the whole table

def _blocks(texts, shingles):
    return F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES, F.lit(1)))


def _block_of(node, blocks):
    return F.pmod(F.xxhash64(node, F.lit("block")), blocks)


def similar_sets(docs: DataFrame, sizes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, root) of every node of ``sizes`` (node, n_shingles) that is similar to another one,
    directly or through others; ``docs`` has their texts."""
    buckets = bucket_count(docs.sparkSession)
    texts = docs.select("text")
    bands = texts.mapInArrow(lambda b: _banded(b, shingle_words, buckets), "bucket int, keys binary, nodes binary")
    families = components(bands.groupBy("bucket").applyInArrow(_met, "a long, b long"))
    members = families.select("node", F.col("root").alias("family")).join(sizes, "node")
    blocks = members.groupBy("family").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"),
                                           F.count("*").alias("texts"))
    members = members.join(blocks, "family").checkpoint()

    def own_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, nodes, _, _ in _distinct(batches, shingle_words):
            yield pa.record_batch([pa.array(nodes), text], names=["node", "text"])

    def links(dealt: DataFrame) -> DataFrame:
        sent = texts.mapInArrow(own_texts, "node long, text string").join(dealt, "node")
        return sent.select("cell", "family", "node", "text").groupBy("cell").applyInArrow(
            lambda t: _verified(t, shingle_words, percent), "a long, b long").checkpoint()

    # Small families share cells; a large one has a cell for each block, and its hubs go to all.
    small = F.col("blocks") == 1
    cell = lambda *of: F.xxhash64("family", *of)
    is_hub = F.pmod(F.xxhash64("node", F.lit("hub")), F.greatest(F.floor(F.col("texts") / HUBS), F.lit(1))) == 0
    dealt = members.withColumn("block", F.explode(
        F.when(small, F.array(F.lit(0).cast("long"))).when(is_hub, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .otherwise(F.array(_block_of("node", F.col("blocks"))))))
    dealt = dealt.withColumn("cell", F.when(small, F.pmod(cell(), F.lit(buckets))).otherwise(cell("block")))
    found = links(dealt)
    large = members.where(~small)
    if large.isEmpty():
        return components(found)
    # Whoever is not in its family's largest component meets all of the family's blocks.
    own = components(found).withColumnRenamed("node", "of")
    large = large.join(own, F.col("node") == F.col("of"), "left").withColumn("root", F.coalesce("root", "node"))
    largest = large.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    large = large.join(largest, "family").select("family", "node", "blocks", "n_shingles", (F.col("root") != F.col("main")).alias("apart"))
    groups = large.where("apart").groupBy("family").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("groups"))
    large = large.join(groups, "family")
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    each_block = large.withColumn("block", _block_of("node", F.col("blocks"))).withColumn("group", F.explode(every("groups")))
    each_group = large.where("apart").withColumn("group", _block_of("node", F.col("groups"))).withColumn("block", F.explode(every("blocks")))
    met = each_block.unionByName(each_group).withColumn("cell", cell("block", "group", F.lit("met")))
    return components(found.unionAll(links(met.select("cell", "family", "node").distinct())))


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, n_shingles (long) and component_id of every row: the smallest id that it reaches over
    links between documents whose distinct shingles are the same to ``percent`` of their union.

    Shingles are ``shingle_words`` words between ASCII white space, A-Z lower-cased; a text with
    fewer words has its whole sequence as the only one.  Null texts and those without words have none
    and are linked with nothing.  A null id is never a component's id, unless all of the component are
    null.  Links are confirmed on whole sets.  The bands miss a pair at 85 percent with a probability
    of about 1e-9, and more similar ones hardly ever.  Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = docs.mapInArrow(lambda b: _measured(b, shingle_words),
                           "doc_id long, n_shingles long, node long").checkpoint()
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"))
    roots = similar_sets(docs, nodes.select("node", "n_shingles"), shingle_words, percent)
    roots = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first")
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    of_node = roots.join(smallest, "root").select("node", "component_id")
    linked = sets.where("n_shingles > 0").join(of_node, "node").select("doc_id", "n_shingles", "component_id")
    return linked.unionAll(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
