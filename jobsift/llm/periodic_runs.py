"""Periodic runs: stretches of a text in which the same words come round again and again.

A run has a smallest period ``q``: words ``q`` apart are equal, for at least three periods, and no
neighbouring word continues it.  Periods are searched octave by octave.  For each octave the
words of a document are exploded into overlapping tiles whose width follows the period, so a tile
costs time in proportion to its length.  In a tile, boundaries lie so close that every run holds
one together with two of its periods; the Z-function of a boundary (how far the words after it
agree with those ``q`` later) tells which periods pass through it.

A tile sees runs only up to its own edges.  Its fragments are shuffled by document and period, and
stitched where they overlap by a period or more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.words import SPACED, word_slices
from jobsift.sinks.files import snapshot

SHORTEST_OCTAVE = 8         # periods below it are searched together
TILE_WORDS = 1 << 16        # a tile's least width; longer periods have tiles of 16 times their octave
RUNS = "array<struct<start: long, length: long, period: long>>"


def _factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``limit``."""
    least = np.arange(limit + 1)
    for p in range(2, int(limit ** 0.5) + 1):
        if least[p] == p:
            own = least[p * p::p]
            own[own == np.arange(p * p, limit + 1, p)] = p
    return least


class _Ranges:
    """Equality of stretches of words, by sums of their hashes times powers of an odd base."""

    def __init__(self, words: np.ndarray):
        base = np.full(len(words) + 1, 0x9E3779B97F4A7C17, dtype=np.uint64)
        base[0] = 1
        self.powers = np.cumprod(base, dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(words * self.powers[:-1], dtype=np.uint64))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` and from ``b`` (after ``a``) are the same."""
        first, second = self.sums[a + length] - self.sums[a], self.sums[b + length] - self.sums[b]
        return first * self.powers[b - a] == second


def _periods_at(boundaries: np.ndarray, words: np.ndarray, ends: np.ndarray, low: int, high: int,
                ranges: _Ranges, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(boundary, period) for the periods in ``low..high - 1`` of which two follow a boundary.

    ``ends`` has the end of each boundary's document.  Periods made up of shorter ones are left out.
    """
    at, period = [], []
    periods = np.arange(low, high)
    for part in np.array_split(boundaries, len(boundaries) * len(periods) // (1 << 22) + 1):
        later = np.minimum(part[:, None] + periods, len(words) - 1)
        i, j = np.nonzero(words[later] == words[part][:, None])
        at.append(part[i])
        period.append(periods[j])
    at, period = np.concatenate(at), np.concatenate(period)
    # The Z-function needs no exact value here: it reaches a whole period, or more for short ones.
    reach = np.maximum(period, 2 * SHORTEST_OCTAVE - period)
    fits = at + period + reach <= ends[np.searchsorted(boundaries, at)]
    at, period, reach = at[fits], period[fits], reach[fits]
    same = ranges.equal(at, at + period, reach)
    at, period = at[same], period[same]
    rest = period.copy()
    whole = np.ones(len(at), dtype=bool)
    while (rest > 1).any():
        shorter = period // factors[rest]
        whole &= (rest == 1) | ~ranges.equal(at, at + shorter, period - shorter)
        rest //= factors[rest]
    return at[whole], period[whole]


def _agreement(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The stretch around ``at`` within ``low..high`` whose words equal those ``period`` later."""
    step = 4 * period + 64
    start, end = at, at
    while end < high - period:
        ahead = min(end + step, high - period)
        differs = np.flatnonzero(words[end:ahead] != words[end + period:ahead + period])
        if len(differs):
            end += int(differs[0])
            break
        end, step = ahead, 2 * step
    step = 4 * period + 64
    while start > low:
        back = max(start - step, low)
        differs = np.flatnonzero(words[back:start] != words[back + period:start + period])
        if len(differs):
            start = back + int(differs[-1]) + 1
            break
        start, step = back, 2 * step
    return start, end + period


def fragments(words: np.ndarray, first: np.ndarray, least_words: int, least_periods: int
              ) -> Iterator[tuple[int, int, int, int]]:
    """(row, period, start, end) of the runs in documents laid end to end, as far as each tile
    sees them; row ``r`` has ``words[first[r]:first[r + 1]]`` and positions count from its start."""
    longest = int(np.diff(first).max(initial=0)) // least_periods
    if not longest:
        return
    factors, ranges = _factors(max(longest, 2)), _Ranges(words)
    low, high = 1, SHORTEST_OCTAVE
    while low <= longest:
        width = max(TILE_WORDS, 16 * high)
        for tile in range(0, len(words), width):
            boundaries = np.arange(tile, min(tile + width, len(words)), max(low, SHORTEST_OCTAVE))
            row = np.searchsorted(first, boundaries, side="right") - 1
            at, periods = _periods_at(boundaries, words, first[row + 1], low, min(high, longest + 1), ranges, factors)
            seen: dict[int, int] = {}           # period: end of the last stretch found in this tile
            for b, q in zip(at.tolist(), periods.tolist()):
                if b + q < seen.get(q, 0):
                    continue
                r = int(np.searchsorted(first, b, side="right")) - 1
                edges = max(int(first[r]), tile - 2 * high), min(int(first[r + 1]), tile + width + 4 * high)
                start, end = _agreement(words, b, q, *edges)
                seen[q] = end
                cut = (start == edges[0] > first[r]) or (end == edges[1] < first[r + 1])
                if cut or end - start >= max(least_words, least_periods * q):
                    yield r, q, start - int(first[r]), end - int(first[r])
        low, high = high, 2 * high


def _solved(batches: Iterable[pa.RecordBatch], least_words: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, _, words in word_slices(batch.column("text"), SPACED):
            found = np.array(list(fragments(words.hashes(), words.first, least_words, least_periods)),
                             dtype=np.int64).reshape(-1, 4)
            if len(found):
                own = batch.select(["doc_id", "digest"]).take(pa.array(found[:, 0] + i))
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found[:, 1:].T)],
                                                 names=["doc_id", "digest", "period", "start", "end"])


def _stitched(found: DataFrame, least_words: int, least_periods: int) -> DataFrame:
    """One row for each run, from fragments that overlap by a period or more."""
    of_period = Window.partitionBy("doc_id", "digest", "period").orderBy("start", "end")
    reached = F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    found = found.withColumn("new", new).withColumn("run", F.sum("new").over(of_period.rowsBetween(
        Window.unboundedPreceding, 0)))
    runs = found.groupBy("doc_id", "digest", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    return runs.select("doc_id", "digest", "start", length.alias("length"), "period").where(
        F.col("length") >= F.greatest(F.lit(least_words), least_periods * F.col("period")))


def find_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3, doc_id: str = "doc_id",
              text: str = "text", to: str = "runs") -> DataFrame:
    """Add the column ``to``: the periodic runs of each text, as (start, length, period), by start
    and then period.

    Words are separated by ASCII white space and numbered from 0.  A run has ``least_words`` words
    and ``least_periods`` of its smallest period or more.  Null and empty texts have no runs.  Rows
    with equal ids are told apart by their texts.  A column named like the result is replaced.
    """
    if least_words < 3 * SHORTEST_OCTAVE or least_periods < 3:
        raise ValueError(f"runs need at least {3 * SHORTEST_OCTAVE} words and 3 periods")
    digest = F.xxhash64(F.col(text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), digest.alias("digest"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, digest long, period long, start long, end long"
    found = rows.mapInArrow(lambda b: _solved(b, least_words, least_periods), schema)
    runs = _stitched(found, least_words, least_periods).groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("found_runs"))
    # Stored, as both the join and later readers of the result need them; texts move once, at every size.
    runs = snapshot(runs, "periodic_runs").select(
        F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest"), "found_runs")
    joined = docs.join(runs.hint("merge"), docs[doc_id].eqNullSafe(F.col("found_id")) & (digest == F.col("found_digest")), "left")
    return joined.withColumn(to, F.coalesce("found_runs", F.array().cast(RUNS))).select(
        *[c for c in docs.columns if c.lower() != to.lower()], to)


def collapse(text: Column, runs: Column) -> Column:
    """The text's words joined by one space, with each run's repetitions of its first period left out."""
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        of, flat = runs.offsets.to_numpy(), runs.values
        start, length, period = (flat.field(k).to_numpy() for k in ("start", "length", "period"))
        for i, j, words in word_slices(texts, SPACED):
            data = words.data.tobytes()
            for r in range(i, j):
                own = data[words.bounds[r - i]:words.bounds[r - i + 1]].split()
                if of[r + 1] > of[r]:
                    keep = np.ones(len(own), dtype=bool)
                    for k in range(of[r], of[r + 1]):
                        keep[start[k] + period[k]:start[k] + length[k]] = False
                    own = [own[k] for k in np.flatnonzero(keep)]
                out.append(b" ".join(own))
        return pa.array(out, pa.binary()).cast(pa.string())

    return F.arrow_udf(kept, "string")(text, runs)
