"""Byte-level BPE encoding and decoding with the ids the merge procedure would give.

Every match of the split pattern is encoded by itself. An automaton of the
reversed vocabulary entries (bytes are mapped to Latin-1 characters for it)
finds the longest entry that ends at a place, and each entry knows the next
shorter one. A token sequence is the result of the merges exactly when each
adjacent pair is compatible, that is, when no merge across their border would
have come first. So the encoder walks from the end of the match, takes the
longest entry compatible with its right neighbour, and backs up where none
fits; a position that failed once is never entered again, which keeps the walk
linear.

The vocabulary is read on the driver and broadcast (its size is fixed), so
executors need no local copy of the file. Merge ranks must rise from the
parts of a token to the token, as in every trained vocabulary.

Null texts encode as empty, empty texts give an empty id list. Repeated rows are
encoded each by itself, long texts whole; an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.workers import TEXTS, Remembered, in_parts

# The split pattern published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# White space as the split pattern knows it: without the separators U+001C to U+001F, which ``re`` counts too.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

# A stretch between two places where a word is followed by white space; no
# match of the pattern crosses such a place.
_STRETCH = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")

# A space inside a run of white space, which the pattern matches as one.
_INNER_SPACE = re.compile(f" (?<={_SPACE} )(?:{_SPACE}|$)")

#: Stretches of text remembered by a worker; longer ones are not.
CACHE_ENTRIES, CACHE_STRETCH = 400_000, 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes texts; builds its automaton and caches once per worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._ready = False

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern, "_ready": False}

    def _prepare(self) -> None:
        self._tokens = {rank: token for token, rank in self.ranks.items()}
        ending = {token.decode("latin-1")[::-1]: rank for token, rank in self.ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for end in ending:
            self._automaton.add_word(end, True)
        self._longest = max(map(len, ending))
        self._lengths, self._shorter, self._begins = {}, {}, {"": -1}
        for end, rank in sorted(ending.items(), key=lambda entry: len(entry[0])):
            self._lengths[rank] = len(end)
            for length in range(1, len(end) + 1):  # the longest entry that begins each path of the automaton
                path = end[:length]
                self._begins[path] = ending.get(path, self._begins[path[:-1]])
            self._shorter[rank] = self._begins[end[:-1]]
        self._matches = regex.compile(self.pattern).findall
        self._borders: dict[int, tuple[list, list]] = {}
        self._fits = Remembered(self._compatible)
        self._stretches = Remembered(self._encode_stretch, CACHE_STRETCH, CACHE_ENTRIES)
        self._ready = True

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit integers."""
        if not self._ready:
            self._prepare()
        if "  " in text or text.endswith(" ") or _INNER_SPACE.search(text):
            stretches = _STRETCH.findall(text)
        else:
            first, *rest = text.split(" ")
            stretches = [first, *[" " + word for word in rest]]
        return np.frombuffer(b"".join(map(self._stretches.__getitem__, stretches)), "<i4")

    def _encode_stretch(self, stretch: str) -> bytes:
        matches = self._matches(stretch)
        if len(matches) > 1:  # a word beside a mark is mostly known without it, or will be needed so
            return b"".join(map(self._stretches.__getitem__, matches))
        ids = self.encode_match(stretch.encode())
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode_match(self, match: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(match)
        if whole is not None:
            return [whole]
        begins, known_path, longest = self._begins, self._automaton.longest_prefix, self._longest
        lengths, shorter, fits = self._lengths, self._shorter, self._fits
        size, turned = len(match), match.decode("latin-1")[::-1]
        failed, taken = set(), []
        end, right, start = size, -1, 0
        token = begins[turned[:known_path(turned[:longest])]]
        while end:
            while token >= 0:
                if right < 0 or fits[token << 32 | right]:
                    start = end - lengths[token]
                    if start not in failed:
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                end, right = start, token
                tail = turned[size - end:size - end + longest]
                token = begins[tail[:known_path(tail)]] if end else -1
            else:
                failed.add(end)
                last = taken.pop()
                end, right, token = end + lengths[last], taken[-1] if taken else -1, shorter[last]
        return taken[::-1]

    def _compatible(self, pair: int) -> bool:
        """Whether two adjacent tokens, the left one in the upper 32 bits, stay apart: no merge across their border comes first."""
        return not self._merges_across(pair >> 32, pair & 0xFFFFFFFF)

    def _merges_across(self, left: int, right: int) -> bool:
        firsts, rank_of = self._border(right)[0], self.ranks.get
        for a, a_until in self._border(left)[1]:
            for b, b_until in firsts:
                rank = rank_of(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return True
        return False

    def _border(self, token: int) -> tuple[list, list]:
        """The parts that stand at a token's left and right border during its merges.

        Each comes with the rank of the merge that ends it; the token itself lasts.
        """
        if token not in self._borders:
            text = self._tokens[token]
            first, last = [(text, float("inf"))], [(text, float("inf"))]
            if len(text) > 1:
                a, b = self._last_merge(text)
                first += [(part, min(until, token)) for part, until in self._border(self.ranks[a])[0]]
                last += [(part, min(until, token)) for part, until in self._border(self.ranks[b])[1]]
            self._borders[token] = (first, last)
        return self._borders[token]

    def _last_merge(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes a token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, float("inf")), i)
                       for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


def encoder(spark: SparkSession, codec: BytePairCodec):
    """A column function from text to its array of ids."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield in_parts(texts, shared.value.encode, pa.list_(pa.int32()))

    def ids_of(text: Column) -> Column:
        return encode(F.coalesce(text, F.lit("")))

    return ids_of


def joined_tokens(sequences: pa.ListArray, known: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes of each sequence of ids: all tokens are laid end to end and cut between sequences."""
    sizes = pc.fill_null(pc.list_value_length(sequences), 0).to_numpy()
    tokens = known.take(sequences.flatten())
    if tokens.null_count:
        raise KeyError("an id stands for no token")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(), dtype=np.int64)])
    cuts = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
    joined = pa.Array.from_buffers(pa.binary(), len(sequences), [None, pa.py_buffer(cuts), tokens.buffers()[2]])
    return pc.if_else(sequences.is_valid(), joined, None) if sequences.null_count else joined


def decoder(spark: SparkSession, codec: BytePairCodec):
    """A column function from an array of ids to the bytes they stand for; null gives null."""
    tokens = {rank: token for token, rank in codec.ranks.items()}
    shared = spark.sparkContext.broadcast([tokens.get(i) for i in range(max(tokens, default=-1) + 1)])

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(shared.value, pa.binary())
        for sequences in batches:
            parts = [joined_tokens(sequences.slice(at, TEXTS), known) for at in range(0, len(sequences), TEXTS)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decode
