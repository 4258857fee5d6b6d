"""SentencePiece BPE encoding and decoding, with the ids that the library of that name gives.

The merges leave one token at the end of every prefix of a text, whatever
follows. So encoding keeps a table of these last tokens: of the pieces that end
at a place (an automaton of the reversed pieces finds the longest, each piece
knows the next shorter one) it is the one that the merges keep apart from the
last token of the prefix before it. The ids are then read from the table
backwards. Whether two tokens stay apart depends on these two alone and is
remembered.

A character without a piece becomes its UTF-8 bytes. No piece runs from a word
into the space after it, so words are encoded by themselves and the frequent
ones remembered.

The model is read on the driver and broadcast (its size is fixed). Models that
normalise texts, or have pieces of their users' own, are refused. Null texts
count as empty; an empty text is the begin and the end id. Repeated rows are
encoded each by itself; an empty table gives an empty one.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.workers import Remembered, in_parts

SPACE = "▁"
UNKNOWN = -1
#: Longer words are not remembered.
CACHE_WORD = 40

# The first of several spaces, and the place before a line break: no merge crosses them.
_FIRST_SPACE = re.compile("(?<! ) |(?=\n)")

# One replacement character for each byte that is not UTF-8.
codecs.register_error("each byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCodec:
    """Encodes and decodes texts with the pieces of a model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if model.normalize(" Ａ  b\n ") != f"{SPACE * 2}Ａ{SPACE * 2}b\n{SPACE}":
            raise ValueError("the model normalises texts or drops spaces")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                        else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.bytes):
            if not model.is_byte(i):
                raise ValueError("the model has no pieces for single bytes")
            self.surface[i] = bytes([byte])
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        #: When a piece is merged: pieces with equal scores share a rank, single characters are there from the start.
        place = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in usual}, reverse=True))}
        self.ranks = {model.id_to_piece(i): place[model.get_score(i)] for i in usual}
        self.ids = {model.id_to_piece(i): i for i in usual}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in self.ids):
            raise ValueError("a piece runs across the end of a word or line")
        #: Tokens that lose a space at the beginning of a text.
        self.leading = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        #: The two parts that the last merge of a piece joins; pieces that no merges make are left out.
        self.parts = {piece: parts for piece in self.ids if len(piece) > 1 and (parts := self._last_merge(piece))}
        self._ready = False

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _prepare(self) -> None:
        made = [piece for piece in self.ids if len(piece) == 1 or piece in self.parts]
        ending = {piece[::-1]: self.ids[piece] for piece in made}
        self._automaton = ahocorasick.Automaton()
        # The automaton tries characters in the order in which they are added, so frequent ones come first.
        for piece in sorted(made, key=lambda piece: (len(piece) > 1, self.ranks[piece])):
            self._automaton.add_word(piece[::-1], True)
        self._longest = max(map(len, made))
        # Of each piece, its length and the next shorter piece that ends where it does; an unknown character is one long.
        self._lengths, self._shorter = [1] * (len(self.surface) + 1), [UNKNOWN] * len(self.surface)
        for piece in made:
            self._lengths[self.ids[piece]] = len(piece)
            self._shorter[self.ids[piece]] = next((ending[end] for at in range(1, len(piece))
                                                   if (end := piece[:at - 1:-1]) in ending), UNKNOWN)
        # The longest piece that begins each path of the automaton.
        self._begins = {"": UNKNOWN}
        for end in sorted(ending, key=len):
            for length in range(1, len(end) + 1):
                path = end[:length]
                self._begins[path] = ending.get(path, self._begins[path[:-1]])
        self._pieces = {i: piece for piece, i in self.ids.items()}
        self._apart = Remembered(self._stay_apart)
        self._borders: dict[str, tuple[list, list]] = {}
        self._words = Remembered(self._encode_said, CACHE_WORD)
        self._ready = True

    def encode(self, text: str) -> bytes:
        """The ids of a text, begin and end included, as little-endian unsigned 32-bit integers."""
        if not self._ready:
            self._prepare()
        if not text:
            words = []
        elif "  " in text or text[0] == " " or SPACE in text:
            words = _FIRST_SPACE.split(" " + text.replace(SPACE, " "))[1:]
        else:
            words = text.replace("\n", " \n").split(" ")
        return b"".join([struct.pack("<I", self.begin), *map(self._words.__getitem__, words), struct.pack("<I", self.end)])

    def _encode_said(self, word: str) -> bytes:
        """The ids of a word without its first space; one that begins with a line break has none."""
        return self._encode_word(("" if word[:1] == "\n" else SPACE) + word.replace(" ", SPACE))

    def _encode_word(self, word: str) -> bytes:
        """The ids of a stretch that no merge leaves."""
        lengths, shorter, apart = self._lengths, self._shorter, self._apart
        begins, known_path, longest = self._begins, self._automaton.longest_prefix, self._longest
        # The last token of each prefix, as far as the longer ones ask for it.
        last: list[int | None] = [None] * (len(word) + 1)
        last[0] = UNKNOWN
        turned = word[::-1]
        waiting, end = [], len(word)
        piece = begins[turned[:known_path(turned[:longest])]]
        while True:
            start = end - lengths[piece]
            before = last[start]
            if before is None:
                waiting.append((end, piece))
                end, tail = start, turned[len(word) - start:len(word) - start + longest]
                piece = begins[tail[:known_path(tail)]]
            elif before == UNKNOWN or piece == UNKNOWN or apart[before << 32 | piece]:
                last[end] = piece
                if not waiting:
                    break
                end, piece = waiting.pop()
            else:
                piece = shorter[piece]
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece == UNKNOWN:
                ids += [self.bytes[byte] for byte in reversed(word[end - 1].encode())]
            else:
                ids.append(piece)
            end -= lengths[piece]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _stay_apart(self, pair: int) -> bool:
        """Whether no merge joins the right border of one token (the upper 32 bits) with the left border of the next."""
        left, right = self._pieces[pair >> 32], self._pieces[pair & 0xFFFFFFFF]
        for a, a_from, a_until in self._border(left)[1]:
            for b, b_from, b_until in self._border(right)[0]:
                rank = self.ranks.get(a + b)
                # Of merges with one rank, the leftmost comes first.
                if rank is not None and max(rank, a_from, b_from) < a_until and max(rank, a_from, b_from) <= b_until:
                    return False
        return True

    def _border(self, piece: str) -> tuple[list, list]:
        """The parts at a token's left and at its right border as merges make it: each with the ranks that begin and end it."""
        if piece not in self._borders:
            made = self.ranks[piece] if len(piece) > 1 else -1
            first, last = [(piece, made, float("inf"))], [(piece, made, float("inf"))]
            if len(piece) > 1:
                a, b = self.parts[piece]
                first += [(part, since, min(until, made)) for part, since, until in self._border(a)[0]]
                last += [(part, since, min(until, made)) for part, since, until in self._border(b)[1]]
            self._borders[piece] = first, last
        return self._borders[piece]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts before it."""
        raw = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        return (raw[1:] if first in self.leading else raw).decode("utf-8", "each byte")

    def __getstate__(self):
        return {name: value for name, value in vars(self).items() if not name.startswith("_")} | {"_ready": False}


def encoder(spark: SparkSession, codec: PieceCodec):
    """A column function from text to its ids: little-endian unsigned 32-bit integers, as binary."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield in_parts(texts, shared.value.encode, pa.binary())

    def ids_of(text: Column) -> Column:
        return encode(F.coalesce(text, F.lit("")))

    return ids_of


def decoder(spark: SparkSession, codec: PieceCodec):
    """A column function from ids, as the encoder gives them, to their text; null gives null."""
    shared = spark.sparkContext.broadcast(codec)

    def text_of(ids: bytes | None) -> str | None:
        return None if ids is None else shared.value.decode(np.frombuffer(ids, "<u4").tolist())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            yield in_parts(sequences, text_of, pa.string())

    return decode
