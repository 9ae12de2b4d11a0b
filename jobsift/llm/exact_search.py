"""Exact top-k search by inner product, one term after the other.

Candidates stay where they are read.  A task turns each batch of them into postings:
for every dimension, the rows that have it and their weights.  Each query then adds its
weighted postings, dimension by dimension, to a dense array of scores, and a partial
selection keeps the best.  Queries are sent to the tasks in blocks of bounded size;
each task returns its k best for each query, which are merged by query.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VALUES = 1 << 23      # components of queries sent to the tasks at once (64 MB)


def _flat(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, dimension, value) of the components that are not zero."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    dimension = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(values)
    return row[used], dimension[used], values[used]


def _postings(vectors: pa.Array) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    row, dimension, value = _flat(vectors)
    order = np.argsort(dimension, kind="stable")
    cuts = np.flatnonzero(np.diff(dimension[order])) + 1
    return {int(dimension[part[0]]): (row[part] if len(part) < len(vectors) else slice(None), value[part])
            for part in np.split(order, cuts) if len(part)}


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    place = np.arange(len(scores))
    if len(scores) > k:
        place = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return place[np.lexsort((ids[place], -scores[place]))[:k]]


def _search(batches, queries: list, k: int):
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]
    for batch in batches:
        ids, postings = batch.column(0).to_numpy(), _postings(batch.column(1))
        for q, (_, own, dimensions, weights) in enumerate(queries):
            scores = np.zeros(len(ids), dtype=np.int64)
            for d, w in zip(dimensions, weights):
                if d in postings:
                    rows, values = postings[d]
                    scores[rows] += w * values
            other = ids != own
            all_ids = np.append(best[q][0], ids[other])
            all_scores = np.append(best[q][1], scores[other])
            keep = _best(all_scores, all_ids, k)
            best[q] = all_ids[keep], all_scores[keep]
    for q, (ids, scores) in enumerate(best):
        if len(ids):
            yield pa.record_batch([pa.array(np.full(len(ids), queries[q][0])), pa.array(np.full(len(ids), queries[q][1])),
                                   pa.array(ids), pa.array(scores)], names=["q", "query_id", "id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query row.

    Both tables have ``id`` (long) and ``vector`` (array of long); missing components count as zero.
    Candidates with the query's own id are left out.  Returns query_id, rank (from 1), id and score;
    equal scores are ranked by smaller id.  Rows without an id, without a vector or with a null in it
    take no part; repeated query rows are answered each for itself.
    """
    usable = F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    queries = queries.select("id", "vector").where(usable)
    candidates = candidates.select("id", "vector").where(usable)
    total = queries.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = -(-total // BLOCK_VALUES) or 1
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        sparse = []
        for i, r in enumerate(rows):
            used = [(d, x) for d, x in enumerate(r.vector) if x]
            sparse.append((i * blocks + block, r.id, [d for d, _ in used], [x for _, x in used]))
        shared = queries.sparkSession.sparkContext.broadcast(sparse)
        found.append(candidates.mapInArrow(lambda b, shared=shared: _search(b, shared.value, k),
                                           "q long, query_id long, id long, score long"))
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
