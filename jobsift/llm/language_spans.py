"""Languages of whole texts and of the spans inside mixed ones.

A word's letters lie in ranges of scripts, which narrow the languages it can be in.
For those, the word's score is the log-likelihood of its byte trigrams in the
language.  Viterbi's algorithm then labels the words of a text, at a penalty for every
switch between languages, so one foreign-looking word changes nothing and a quoted
passage becomes a span of its own.

Texts are labelled in stretches of words side by side: the best path through a stretch
is found for every label that may come before it, and stretches are then chained.  A
very long text takes no longer than many short ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import LOWER, Words, word_bytes, word_slices

LETTERS = word_bytes((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
CELLS = 1 << 16             # byte trigrams are counted by hash
STRETCH = 128
LABELS = "struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"

# Scripts by the first byte of a character in UTF-8 (Latin, Greek, Cyrillic, Armenian and Hebrew,
# Arabic, Indic and South-East Asian, kana, Han, Hangul).  0: digits, punctuation, symbols.
SCRIPT = np.zeros(256, dtype=np.uint16)
for _first, _last, _bit in ((0x41, 0x5A, 0), (0x61, 0x7A, 0), (0xC3, 0xCA, 0), (0xCD, 0xCF, 1), (0xD0, 0xD3, 2),
                            (0xD4, 0xD7, 3), (0xD8, 0xDD, 4), (0xE0, 0xE1, 5), (0xE3, 0xE3, 6), (0xE4, 0xE9, 7),
                            (0xEA, 0xED, 8)):
    SCRIPT[_first:_last + 1] = 1 << _bit


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray      # log-likelihood of a trigram's cell in each language
    scripts: np.ndarray     # the scripts of each language, as bits
    usual: int              # the language of texts whose letters are in no known script


def _scripts(words: Words) -> np.ndarray:
    return np.bitwise_or.reduceat(SCRIPT[words.data], words.start) if len(words.start) else words.start


def _cells(words: Words) -> np.ndarray:
    """For every byte: the cell of the trigram that ends there, words beginning after a blank."""
    data = LOWER[words.data].astype(np.uint32)
    data[~LETTERS[words.data]] = 0x20
    padded = np.concatenate([np.full(2, 0x20, dtype=np.uint32), data])
    cell = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return (cell * np.uint32(2654435761)) >> np.uint32(16)


def _count(batches, languages: list[str]):
    """Trigrams and words by script of each language: one row for a task and language."""
    cells = np.zeros((len(languages), CELLS), dtype=np.int64)
    scripts = np.zeros((len(languages), 16), dtype=np.int64)
    number = {x: i for i, x in enumerate(languages)}
    for batch in batches:
        langs = np.array([number[x] for x in batch.column(0).to_pylist()])
        for i, j, words in word_slices(batch.column(1), LETTERS):
            cell, bits = _cells(words), _scripts(words)
            for r in range(j - i):
                own = cell[words.bounds[r]:words.bounds[r + 1]][LETTERS[words.data[words.bounds[r]:words.bounds[r + 1]]]]
                cells[langs[i + r]] += np.bincount(own, minlength=CELLS)
                found = bits[words.first[r]:words.first[r + 1]]
                scripts[langs[i + r]] += ((found[:, None] >> np.arange(16)) & 1).sum(axis=0)
    for i, language in enumerate(languages):
        if cells[i].any():
            yield pa.record_batch([pa.array([language]), pa.array([cells[i].tobytes()]), pa.array([scripts[i].tobytes()])],
                                  names=["lang", "cells", "scripts"])


def _add(table: pa.Table) -> pa.Table:
    total = lambda name: [sum(np.frombuffer(x.as_py(), dtype=np.int64) for x in table[name]).tobytes()]
    return pa.table({"lang": table["lang"][:1], "cells": total("cells"), "scripts": total("scripts")})


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 40_000) -> Model:
    """Learn the languages of labelled texts.

    Rows without text or language are left out.  Of more than ``max_documents`` rows, an even share
    of every language is used, chosen by a hash of the text.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if languages:
        each = max_documents / len(languages)
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, each / n))])
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    schema = "lang string, cells binary, scripts binary"
    found = {r.lang: r for r in rows.mapInArrow(lambda b: _count(b, languages), schema)
             .groupBy("lang").applyInArrow(_add, schema).collect()}      # one row a language
    languages = sorted(found)
    cells = np.array([np.frombuffer(found[x].cells, dtype=np.int64) for x in languages]).reshape(-1, CELLS)
    scripts = np.array([np.frombuffer(found[x].scripts, dtype=np.int64) for x in languages]).reshape(-1, 16)
    scores = np.log((cells + 0.5) / (cells.sum(axis=1, keepdims=True) + 0.5 * CELLS))
    common = scripts >= np.maximum(0.05 * scripts.sum(axis=1, keepdims=True), 1)
    return Model(languages, scores.T.astype(np.float32), common @ (1 << np.arange(16)),
                 int(np.argmax([sizes[x] for x in languages])) if languages else -1)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every word on the best path of its text, which loses ``penalty`` at each switch.

    ``scores``: words by labels; text t has words ``first[t]:first[t + 1]``.
    """
    n_labels = scores.shape[1]
    lengths = np.diff(first)
    size = STRETCH if n_labels <= 16 else int(lengths.max(initial=1))   # many labels: whole texts
    count = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = first[text] + number * size
    length = np.minimum(size, first[text + 1] - begin)
    # value[c, s, l]: best path through stretch c so far that ends in l, if s came before it
    value = np.full((len(text), n_labels if n_labels <= 16 else 1, n_labels), -np.inf)
    if n_labels <= 16:
        value[:, np.arange(n_labels), np.arange(n_labels)] = 0
    else:
        value[:] = 0
    back = np.zeros((size, *value.shape), dtype=np.uint8 if n_labels < 256 else np.uint16)
    labels = np.arange(n_labels)
    for t in range(min(size, int(length.max(initial=0)))):
        going = np.flatnonzero(length > t)
        now = value[going]
        best = now.argmax(axis=2)[:, :, None]
        switched = np.take_along_axis(now, best, axis=2) - penalty
        stay = now >= switched
        back[t, going] = np.where(stay, labels, best)
        value[going] = np.where(stay, now, switched) + scores[begin[going] + t][:, None, :]
    # Chain the stretches of each text, then go back from its best end.
    starts = np.cumsum(count) - count
    total = np.zeros((len(text) + 1, n_labels))
    before = np.zeros((len(text), n_labels), dtype=np.int64)
    for k in range(int(count.max(initial=0))):
        c = starts[count > k] + k
        entered = total[c - 1] if k else np.zeros((len(c), n_labels))
        paths = entered[:, :value.shape[1], None] + value[c]
        before[c] = paths.argmax(axis=1)
        total[c] = paths.max(axis=1)
    end = np.zeros(len(text), dtype=np.int64)
    for k in range(int(count.max(initial=0)), 0, -1):
        c = starts[count >= k] + k - 1
        last = count[count >= k] == k
        end[c[last]] = total[c[last]].argmax(axis=1)
        inner = c[~last]
        end[inner] = before[inner + 1, end[inner + 1]]
    path = np.zeros(len(scores), dtype=np.int64)
    came, state = before[np.arange(len(text)), end] if len(text) else end, end.copy()
    for t in range(min(size, int(length.max(initial=0))) - 1, -1, -1):
        going = np.flatnonzero(length > t)
        path[begin[going] + t] = state[going]
        state[going] = back[t, going, came[going], state[going]]
    return path


def _label(texts: pa.Array, model: Model, penalty: float) -> pa.Array:
    langs, shares, spans = [], [], []
    for i, j, words in word_slices(texts, LETTERS):
        bits = _scripts(words)
        real = np.flatnonzero(bits)
        first = np.searchsorted(real, words.first)
        sums = np.zeros((len(words.data) + 1, len(model.languages)))
        np.cumsum(model.scores[_cells(words)], axis=0, dtype=np.float64, out=sums[1:])
        scores = sums[words.end[real]] - sums[words.start[real]]
        able = (bits[real, None] & model.scripts) > 0
        scores[~able & able.any(axis=1, keepdims=True)] -= 1e4
        path = best_path(scores, first, penalty)
        character = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        row = np.repeat(np.arange(j - i), np.diff(first))
        votes = np.bincount(row * len(model.languages) + path, words.end[real] - words.start[real],
                            (j - i) * len(model.languages)).reshape(j - i, -1)
        new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(path) != 0))[:len(row)])
        ends = np.append(new, len(row))[1:] - 1
        own = [[] for _ in range(j - i)]
        at = character[words.bounds[:-1]]
        for r, label, a, b in zip(row[new].tolist(), path[new].tolist(), character[words.start[real[new]]].tolist(),
                                  character[words.end[real[ends]]].tolist()):
            own[r].append({"lang": model.languages[label], "start": a - int(at[r]), "end": b - int(at[r])})
        spans += own
        for r in range(j - i):
            if votes[r].any():
                langs.append(model.languages[int(votes[r].argmax())])
                shares.append(float(votes[r].max() / votes[r].sum()))
            else:
                odd = words.data[words.bounds[r]:words.bounds[r + 1]]
                letter = (odd > 127).any() and any(map(str.isalpha, odd.tobytes().decode(errors="replace")))
                langs.append(model.languages[model.usual] if letter else "und")
                shares.append(0.0)
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), pa.array(shares, pa.float64()),
         pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
        names=["lang", "score", "spans"])


def label(docs: DataFrame, model: Model, text: str = "text", to: str = "language", penalty: float = 12.0) -> DataFrame:
    """Add the struct column ``to``: lang, the language of most of a text; score, its share of the
    letters; and spans (lang, start, end in characters) of each language.

    Null, empty and letterless texts are ``und``, with no spans; so is every text if the model knows no
    language.  Digits, punctuation and symbols are no letters in any script.  A column named like the
    result is replaced.
    """
    unknown = F.struct(F.lit("und"), F.lit(0.0), F.array()).cast(LABELS)
    if not model.languages:
        return docs.withColumn(to, unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = F.arrow_udf(lambda t: _label(t, shared.value, penalty), LABELS)(F.col(text))
    return docs.withColumn(to, F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(unknown))
