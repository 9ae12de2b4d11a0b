"""Long keyword lists, tested with an automaton that reads each text once.

A few words are fastest as ``contains`` tests in generated code, but every test reads the
text again and adds to the plan.  An Aho-Corasick automaton finds any of a million words
in one pass; it is built once per Python worker.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lists longer than this use the automaton.
MANY_WORDS = 500


@lru_cache(maxsize=8)
def _automaton(ranked: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, rank in ranked:
        automaton.add_word(word, min(rank, automaton.get(word, rank)))
    automaton.make_automaton()
    return automaton


def _stands_alone(text: str, word: str, end: int) -> bool:
    """Whether the word that ends before ``end`` has no letter or digit at its sides; white space at its
    own ends is not part of it."""
    first = end - len(word.lstrip())
    last = end - len(word) + len(word.rstrip())
    around = text[max(first - 1, 0):first] + text[last:last + 1]
    return not any(c.isalpha() or c.isdecimal() for c in around)


def words_found(text: Column, words: list[str]) -> Column:
    """The distinct ``words`` that occur in ``text``, as (word, alone): whether any occurrence of it is more
    than a part of a longer word.  One pass over each text, however many words there are; an empty word
    and a null text find nothing."""
    ranked = tuple((word, i) for i, word in enumerate(dict.fromkeys(words)) if word)
    names = list(dict.fromkeys(words))

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("word", T.StringType()),
                                           T.StructField("alone", T.BooleanType())])))
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            alone: dict[str, bool] = {}
            for end, i in _automaton(ranked).iter(t) if t and ranked else ():
                word = names[i]
                alone[word] = alone.get(word, False) or _stands_alone(t, word, end + 1)
            rows.append([{"word": w, "alone": a} for w, a in alone.items()])
        return pa.array(rows, pa.list_(pa.struct([("word", pa.string()), ("alone", pa.bool_())])))

    # Declared nondeterministic, so that no text is searched again for a second use of the result.
    return found.asNondeterministic()(text)


def least_match(text: Column, ranks: list[tuple[str, int]]) -> Column:
    """The least rank of the words that occur in ``text``, anywhere in it; null if none does.

    ``ranks`` has ``(word, rank)`` pairs; an empty word occurs in every text, and no word in a null.
    """
    always = min((rank for word, rank in ranks if not word), default=None)
    ranked = tuple((word, rank) for word, rank in ranks if word)

    @F.arrow_udf(T.LongType())
    def least(texts: pa.Array) -> pa.Array:
        found = []
        automaton = _automaton(ranked) if ranked else None
        for t in texts.to_pylist():
            matches = [rank for _, rank in automaton.iter(t)] if t and automaton else []
            if always is not None and t is not None:
                matches.append(always)
            found.append(min(matches, default=None))
        return pa.array(found, pa.int64())

    return least(text)
