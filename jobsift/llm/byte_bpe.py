"""Byte-level BPE encoding and decoding by finite-state machines.

Merges are compiled into a transducer that reads bytes and emits token ids.  It
rests on a property of BPE: a token sequence is the encoding of its text exactly
if every two neighbours survive next to each other when joined.  So exactly one
token can end each prefix of a text: the one that may follow the token ending
where it begins.  The transducer's states are sets of positions in the trie of
tokens, one for each place where an unfinished token may have begun.  States and
transitions are determinised when a text first needs them; there are at most as
many as the trie has nodes.  A token is emitted once every unfinished one begins
after it, so the lookahead is bounded by the longest tokens.

Decoding takes tokens in chunks: a table gives their bytes, and an incremental UTF-8
state machine the text.  A character that two tokens share may be split between chunks;
the machine keeps its first bytes until the others come.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm.words import give_back, slices

# How texts are split before merging, with white space as Unicode defines it.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
         rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class Transducer:
    """Encodes pieces of text by the ranks of a vocabulary (bytes -> rank, which is the id)."""

    BLOCK = 4096                # bytes read between two emissions
    MOST_PAIRS = 300_000        # token pairs remembered for single pieces

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._pairs: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        # The trie: a node is a number, its edges are keyed by 256 * node + byte.
        self._edges: dict[int, int] = {}
        self._token_at: dict[int, tuple[int, int]] = {}
        for token, i in ranks.items():
            node = 0
            for b in token:
                node = self._edges.setdefault(256 * node + b, len(self._edges) + 1)
            self._token_at[node] = i, len(token)
        # A state's nodes with the bytes each has read, the longest first; the tokens that end
        # in it, with their lengths; and its moves by byte.
        self._members: list[tuple[tuple[int, int], ...]] = [()]
        self._ending: list[tuple[tuple[int, int], ...]] = [()]
        self._moves: list[dict[int, int]] = [{}]
        self._states = {(): 0}
        # The same for many pieces at once, filled from the above as needed.
        self._next = np.full((1024, 256), -1, dtype=np.int32)
        self._offers = np.zeros((1024, 12, 2), dtype=np.int32)
        self._pair_keys = np.full(1 << 20, -1, dtype=np.int64)
        self._pair_good = np.zeros(1 << 20, dtype=bool)
        self._length = np.zeros(max(self.tokens) + 1, dtype=np.int32)
        for i, token in self.tokens.items():
            self._length[i] = len(token)

    def _step(self, state: int, byte: int) -> int:
        """The state after ``byte``, made on first use."""
        target = self._moves[state].get(byte)
        if target is not None:
            return target
        reached = [(self._edges.get(256 * node + byte), n + 1)
                   for node, n in (*self._members[state], (0, 0))]
        members = tuple(x for x in reached if x[0] is not None)
        target = self._states.setdefault(members, len(self._members))
        if target == len(self._members):
            self._members.append(members)
            self._ending.append(tuple(self._token_at[node] for node, _ in members
                                      if node in self._token_at))
            self._moves.append({})
        self._moves[state][byte] = target
        return target

    def _split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        if token not in self._halves:
            parts = list(map(self.ranks.__getitem__, map(bytes, zip(self.tokens[token]))))
            while len(parts) > 2:
                _, i = min((self._joined(a, b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i:i + 2] = [self._joined(parts[i], parts[i + 1])]
            self._halves[token] = parts[0], parts[1]
        return self._halves[token]

    def _joined(self, a: int, b: int) -> int:
        return self.ranks.get(self.tokens[a] + self.tokens[b], 1 << 40)

    def _survive(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens while they are built.

        Goes back in time: undoes the later merge of the two sides again and again, and asks
        whether the tokens then at the border would have merged before they were absorbed.
        Doubled ranks order equal merges from left to right.
        """
        absorbed = 1 << 50
        while 2 * self._joined(left, right) >= absorbed or self._joined(left, right) == 1 << 40:
            if len(self.tokens[left]) == len(self.tokens[right]) == 1:
                return True
            if len(self.tokens[right]) == 1 or left > right and len(self.tokens[left]) > 1:
                absorbed, left = 2 * left, self._split(left)[1]
            else:
                absorbed, right = 2 * right + 1, self._split(right)[0]
        return False

    def _good(self, before: int, token: int) -> bool:
        key = before << 20 | token
        if before >= 0 and key not in self._pairs:
            if len(self._pairs) >= self.MOST_PAIRS:
                self._pairs.clear()
            self._pairs[key] = self._survive(before, token)
        return before < 0 or self._pairs[key]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length, in time proportional to it."""
        out: list[int] = []
        last = [(-1, 0)]         # the token that ends each prefix since the last emission
        state = 0
        for byte in piece:
            state = self._step(state, byte)
            last.append(next(t for t in self._ending[state] if self._good(last[-t[1]][0], t[0])))
            if len(last) > self.BLOCK:
                border = self._settled(last, [n for _, n in self._members[state]])
                out += self._trace(last, border)
                last = last[border:]
                last[0] = (last[0][0], 0)
        return out + self._trace(last, len(last) - 1)

    def _steps(self, states: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """_step for many pieces."""
        found = self._next[states, byte]
        if (found < 0).any():
            for key in np.unique(states[found < 0].astype(np.int64) << 8 | byte[found < 0]).tolist():
                target = self._step(key >> 8, key & 255)
                while target >= len(self._next):
                    self._next = np.vstack([self._next, np.full_like(self._next, -1)])
                    self._offers = np.concatenate([self._offers, np.zeros_like(self._offers)])
                self._next[key >> 8, key & 255] = target
                offers = self._ending[target]
                while len(offers) > self._offers.shape[1]:
                    self._offers = np.concatenate([self._offers, np.zeros_like(self._offers)], axis=1)
                self._offers[target, :len(offers)] = offers
            found = self._next[states, byte]
        return found

    def _goods(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """_good for many pieces: a direct-mapped table in front of it."""
        keys = before.astype(np.int64) << 20 | token
        slots = (keys * 0x9E3779B97F4A7C1 >> 24) & (len(self._pair_keys) - 1)
        new = np.flatnonzero((self._pair_keys[slots] != keys) & (before >= 0))
        good = self._pair_good[slots] | (before < 0)
        if len(new):
            distinct, back = np.unique(keys[new], return_inverse=True)
            found = np.array([self._survive(k >> 20, k & 0xFFFFF) for k in distinct.tolist()])
            good[new] = found[back]
            self._pair_keys[slots[new]] = keys[new]
            self._pair_good[slots[new]] = found[back]     # of equal slots the last stays, in both
        return good

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of many short pieces, which take each step of the machine together."""
        sizes = np.array([len(p) for p in pieces])
        order = np.argsort(-sizes, kind="stable")
        longest, sizes = int(sizes.max(initial=0)), sizes[order]
        text = np.frombuffer(b"".join(pieces[i].ljust(longest, b"\0") for i in order.tolist()),
                             dtype=np.uint8).reshape(-1, max(longest, 1)).T.copy()
        last = np.full((longest + 1, len(pieces)), -1, dtype=np.int32)
        states = np.zeros(len(pieces), dtype=np.int32)
        for t in range(1, longest + 1):
            going = int(np.searchsorted(-sizes, -t, side="right"))
            states = self._steps(states[:going], text[t - 1, :going])
            open_, k = np.arange(going), 0
            while len(open_):
                token, length = self._offers[states[open_], k].T
                good = self._goods(last[t - length, open_], token)
                last[t, open_[good]] = token[good]
                open_, k = open_[~good], k + 1
        out = np.full((longest, len(pieces)), -1, dtype=np.int32)     # from the last token back
        ends, count = sizes.copy(), np.zeros(len(pieces), dtype=np.int64)
        going = np.flatnonzero(ends > 0)
        while len(going):
            token = last[ends[going], going]
            out[count[going], going] = token
            count[going] += 1
            ends[going] -= self._length[token]
            going = going[ends[going] > 0]
        found: list[tuple[int, ...]] = [()] * len(pieces)
        for i, n, ids in zip(order.tolist(), count.tolist(), out.T.tolist()):
            found[i] = tuple(ids[n - 1::-1]) if n else ()
        return found

    @staticmethod
    def _settled(last: list[tuple[int, int]], unfinished: list[int]) -> int:
        """The last border that every unfinished token's own past shares."""
        ends = {len(last) - 1, *(len(last) - 1 - n for n in unfinished)}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - last[end][1])
        return ends.pop()

    @staticmethod
    def _trace(last: list[tuple[int, int]], end: int) -> list[int]:
        found = []
        while end > 0:
            found.append(last[end][0])
            end -= last[end][1]
        return found[::-1]


class Codec:
    """Encodes whole texts; frequent chunks of text are remembered."""

    # A space before a character that is no white space always begins a piece, so texts are cut
    # there first.  Most texts have no other white space around spaces and need no pattern.
    BORDER = re.compile(r" (?=\S)")
    OTHER_SPACE = re.compile(r" (?:\s|\Z)")
    SHORT = 40                  # characters of the longest chunk that is remembered
    MOST_CHUNKS = 100_000

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(split)
        # Chunks are keyed without the space before them; the first chunk of a text, which has
        # none, is keyed with a space in front.
        self._chunks: dict[str, tuple[int, ...]] = {}

    def _encode_chunks(self, chunks: list[str]) -> list[tuple[int, ...]]:
        pieces = [self.split.findall(c[1:] if c[0] == " " else " " + c) for c in chunks]
        new = list(set(chain.from_iterable(pieces)))
        short = [p.encode() for p in new if len(p) <= self.SHORT]
        ids = dict(zip((p for p in new if len(p) <= self.SHORT),
                       self.transducer.encode_pieces(short)))
        for p in new:
            if p not in ids:
                ids[p] = tuple(self.transducer.encode_piece(p.encode()))
        return [ids[found[0]] if len(found) == 1 else
                tuple(chain.from_iterable(map(ids.__getitem__, found))) for found in pieces]

    def forget(self) -> None:
        """Drop the remembered chunks; a worker that goes on to other work has no use for them."""
        self._chunks.clear()
        give_back()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; chunks not seen before are encoded together."""
        if len(self._chunks) > self.MOST_CHUNKS:
            self._chunks.clear()
        cut = []
        for text in texts:
            chunks = self.BORDER.split(text) if self.OTHER_SPACE.search(text) else text.split(" ")
            chunks[0] = " " + chunks[0]
            cut.append(chunks)
        new = list(set().union(*cut).difference(self._chunks))
        self._chunks.update(zip(new, self._encode_chunks(new)))
        ids = [np.fromiter(chain.from_iterable(map(self._chunks.__getitem__, chunks)), dtype=np.int32)
               for chunks in cut]
        for chunk in new:
            if len(chunk) > self.SHORT:
                del self._chunks[chunk]
        return ids


class Decoder:
    """The bytes of token ids; needs the vocabulary only, not the transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {i: t for t, i in ranks.items()}
        size = max(ranks.values()) + 1
        self._lengths = np.zeros(size, dtype=np.int64)
        for token, i in ranks.items():
            self._lengths[i] = len(token)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)),
                                    dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(int(ends[-1]) if len(ends) else 0)
        return self._bytes[at + np.repeat(self._starts[ids] - (ends - lengths), lengths)].tobytes()


class Utf8Stream:
    """Text from a stream of tokens: keeps the bytes of an unfinished character for the next."""

    def __init__(self, decoder: Decoder):
        self.decoder = decoder
        self._machine = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Sequence[int]) -> str:
        return self._machine.decode(self.decoder.decode(np.asarray(ids, dtype=np.int64)))

    def close(self) -> str:
        """What is left of a character that never ended, as a replacement character."""
        return self._machine.decode(b"", final=True)

    def read(self, ids: Sequence[int], chunk: int = 1 << 14) -> str:
        """The whole text of a finished sequence, ``chunk`` tokens at a time."""
        return "".join([*(self.feed(ids[i:i + chunk]) for i in range(0, len(ids), chunk)), self.close()])


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The content of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> Codec:
    """The codec of a rank file, built once per Python worker."""
    return Codec(parse_ranks(lines))


@lru_cache(maxsize=2)
def _decoder(lines: bytes) -> Decoder:
    return Decoder(parse_ranks(lines))


def _vocabulary(spark: SparkSession, ranks_path: str):
    """A rank file of the session's own machine, sent to the workers (about a megabyte;
    its size is the vocabulary's and does not depend on the data)."""
    with open(ranks_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text`` as an array of int; null and empty texts give none."""
    lines = _vocabulary(docs.sparkSession, ranks_path)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(lines.value)
        for texts in batches:
            ids: list[np.ndarray] = []
            for i, j, _, _ in slices(texts):
                ids += codec.encode([t or "" for t in texts[i:j].to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, dtype=np.int32)]))
        codec.forget()

    # Declared nondeterministic, so that Spark never encodes again for a second use of the ids.
    return docs.withColumn(to, ids_of_text.asNondeterministic()(F.col(text)))


def decode(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that column ``ids`` stands for; null gives an empty one.  Bytes that are no UTF-8, as in
    ids that were cut within a character, become replacement characters.  A column named ``to`` is replaced."""
    lines = _vocabulary(tokens.sparkSession, ranks_path)

    @F.arrow_udf(T.StringType())
    def text_of_ids(column: pa.Array) -> pa.Array:
        decoder = _decoder(lines.value)
        flat = column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
        stream = Utf8Stream(decoder)
        return pa.array([stream.read(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends)], pa.string())

    return tokens.withColumn(to, text_of_ids(F.col(ids)))
