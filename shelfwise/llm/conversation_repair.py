"""Cheapest repair of conversations whose turns are missing, repeated, cut off or said by the wrong side.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn, the assistant last. Each turn is kept (``K``, free), given
to user or assistant (``R``, 3) or deleted (``D``, 4); an empty turn can be
inserted anywhere (``I``, 3). Blank and repeated turns must be deleted, and a
turn that breaks off costs 3 more unless it is deleted. Of equally cheap
repairs, the one whose letters come first in ASCII order is taken.

A Viterbi search keeps the best repair for each state that a conversation can be
in. Their edits share a tree of back pointers that counts its users: branches
of repairs given up are freed, and once all survivors share an ancestor, the
edits up to it are final and leave the tree. Survivors are ranked by their
complete edits, so a tie is settled without reading them again. Memory holds
undecided edits only, never texts.

Conversations are streams of sorted rows: a very long one passes through its
task turn by turn. Rows go by turn (nulls first), then by role and a digest of
the text. Null roles and texts count as one space. Rows without a conversation
id are one conversation. An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
_SPACES = r"[\x20\x09-\x0D]"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows of output handed on at once, and characters of text in them.
ROWS, CHARACTERS = 5_000, 4_000_000

# What a repair has given so far: nothing, a system turn only, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
#: How much dearer at most the rest of a repair gets if it goes on from an assistant or user turn instead of any other state.
DETOUR = {ASSISTANT: 4, USER: 7}


class Edits:
    """A node of the tree: edits that follow those of its parent."""

    __slots__ = ("parent", "letters", "users")

    def __init__(self, parent: Edits | None, letters: str):
        self.parent, self.letters, self.users = parent, letters, 0
        if parent is not None:
            parent.users += 1

    def release(self) -> None:
        """Free this branch as far as nothing else grows from it."""
        node = self
        while node.users == 0 and node.parent is not None:
            parent, node.parent = node.parent, None
            parent.users -= 1
            node = parent


def moves(role: str, delete: bool, truncated: bool) -> list[tuple[int, int, int, str]]:
    """The ways to treat a turn: state before, state after, cost and edits.

    An insertion stands before the turn that needs it, never before a deletion:
    behind one it costs the same and comes first in ASCII order.
    """
    ways = [(state, state, DELETE, "D") for state in STATES]
    if delete:
        return ways
    extra = TRUNCATED if truncated else 0
    if role == "s":
        ways.append((NOTHING, SYSTEM, extra, "K"))
    for state in STATES:
        due, other = ("a", "u") if state == USER else ("u", "a")
        after = {"u": USER, "a": ASSISTANT}
        ways.append((state, after[due], extra + (0 if role == due else REROLE), "K" if role == due else "R"))
        ways.append((state, after[other], extra + INSERT + (0 if role == other else REROLE), "IK" if role == other else "IR"))
        if role == due:
            ways.append((state, after[due], extra + REROLE, "R"))
    return ways


class Repair:
    """The cheapest repair of one conversation, found turn by turn."""

    _moves: dict[tuple, list] = {}

    def __init__(self):
        self.root = Edits(None, "")
        # Of each state that can be reached: cost, rank of the edits among the survivors, edits.
        self.survivors = {NOTHING: (0, 0, self.root)}
        self.deletions, self.final = 0, []

    def add(self, role: str, delete: bool, truncated: bool) -> None:
        if delete:  # for every survivor alike
            self.deletions += 1
            return
        self._write_deletions()
        key = role, delete, truncated
        if key not in self._moves:
            self._moves[key] = moves(*key)
        best: dict[int, tuple] = {}
        for before, after, cost, letters in self._moves[key]:
            if before in self.survivors:
                spent, rank, edits = self.survivors[before]
                way = spent + cost, rank, letters, edits
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        # A state from which no cheapest repair can come any more is given up.
        limit = min((best[state][0] + detour for state, detour in DETOUR.items() if state in best), default=float("inf"))
        self._go_on({state: way for state, way in best.items() if way[0] <= limit})

    def _go_on(self, best: dict[int, tuple]) -> None:
        old = [edits for _, _, edits in self.survivors.values()]
        order = sorted(best, key=lambda state: best[state][1:3])
        self.survivors = {state: (best[state][0], rank, Edits(best[state][3], best[state][2]))
                          for rank, state in enumerate(order)}
        for edits in old:
            edits.release()
        if self.root.users == 1:
            self._settle()

    def _write_deletions(self) -> None:
        if self.deletions:
            letters, self.deletions = "D" * self.deletions, 0
            self._go_on({state: (cost + DELETE * len(letters), rank, letters, edits)
                         for state, (cost, rank, edits) in self.survivors.items()})

    def _settle(self) -> None:
        """Move the edits that all survivors share out of the tree."""
        node, path = next(iter(self.survivors.values()))[2], []
        while node is not self.root:
            path.append(node)
            node = node.parent
        while self.root.users == 1 and path:
            self.root = path.pop()
            self.root.parent = None
            self.final.append(self.root.letters)

    def finish(self) -> tuple[int, str]:
        """Cost and edits of the whole repair."""
        self._write_deletions()
        ends = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, _, last, node = min((cost + INSERT * len(ends[state]), rank, ends[state], edits)
                                  for state, (cost, rank, edits) in self.survivors.items())
        rest = [last]
        while node is not self.root:
            rest.append(node.letters)
            node = node.parent
        return cost, "".join(self.final + rest[::-1])


def filled(column: str) -> Column:
    return F.coalesce(column, F.lit(" "))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the first and
    the last; ``blank``, ``duplicate`` and ``truncated``, each turn counted under its
    first fault; ``illegal``, the neighbours that may not follow each other;
    ``cost``; and ``audit``, the letters of the edits in order.
    """
    text = filled("text")
    slim = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), filled("role").alias("role"), F.sha2(text, 256).alias("digest"),
        (~text.rlike(rf"[^\x20\x09-\x0D]")).alias("blank"), (~text.rlike(rf"[.!?]{_SPACES}*\z")).alias("truncated"))
    message = ["conv_id", "role", "digest"]
    repeated = slim.groupBy(*message).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    same = " and ".join(f"t.{name} <=> r.{name}" for name in message)
    marked = slim.alias("t").join(repeated.alias("r"), F.expr(same), "left").select(
        "t.*", F.expr("coalesce(struct(t.turn) > r.first, false)").alias("again"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_audits, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                       "illegal long, cost long, audit string")


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = None
    done: list[tuple] = []
    current, begun = None, False
    for batch in batches:
        types = types or [batch.schema.types[0], *[pa.int64()] * 6, pa.string()]
        for conv, turn, role, digest, blank, truncated, again in zip(*(column.to_pylist() for column in batch.columns)):
            if not begun or conv != current:
                if begun:
                    done.append(_closed(current, counts, turns, repair))
                current, begun, repair = conv, True, Repair()
                counts, turns = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0), [None, None, 0]
                before = None
            # Copies within one turn follow each other.
            duplicate = again or before is not None and before == (turn, role, digest)
            fault = "blank" if blank else "duplicate" if duplicate else "truncated" if truncated else None
            if fault:
                counts[fault] += 1
            if before is not None and before[1][:1] + role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            before = turn, role, digest
            repair.add(role[:1], blank or duplicate, truncated)
        if len(done) >= ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done = []
    if begun:
        done.append(_closed(current, counts, turns, repair))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)


def _closed(conv, counts: dict[str, int], turns: list, repair: Repair) -> tuple:
    first, last, distinct = turns
    return conv, 0 if first is None else last - first + 1 - distinct, *counts.values(), *repair.finish()


def repaired_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.

    ``audits`` is what ``audit_conversations`` found in ``turns``. A
    conversation's rows come out together and in order. One whose turns are all
    deleted has no rows.
    """
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), filled("role").alias("role"),
                        F.sha2(filled("text"), 256).alias("digest"), filled("text").alias("text"))
    nothing = F.lit(None)
    edits = audits.select("conv_id", F.lit(0).alias("kind"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
                          nothing.cast("string").alias("digest"), F.col("audit").alias("text"))
    ordered = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(
        _repaired, f"conv_id {id_type}, place long, edit string, role string, text string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["conv_id", "place", "edit", "role", "text"])

    out, size = [], 0
    conv, audit, at, place, last = None, "", 0, 0, ""

    def say(edit: str, role: str, text: str) -> None:
        nonlocal place, last, size
        out.append((conv, place, edit, role, text))
        place, last, size = place + 1, role[:1], size + len(text)

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            say("I", "assistant" if last == "u" else "user", "")
            at += 1

    for batch in batches:
        id_type = batch.schema.types[0]
        for row_conv, kind, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if kind == 0:
                insert()  # those at the end of the conversation before
                conv, audit, at, place, last = row_conv, text, 0, 0, ""
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                say(edit, role if edit == "K" else "assistant" if last == "u" else "user", text)
            if len(out) >= ROWS or size >= CHARACTERS:
                yield packed(out, id_type)
                out, size = [], 0
    insert()
    if out:
        yield packed(out, id_type)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, taken row by row in the order given."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.types[0]),
                                                  pa.array([d for _, d in done])], ["conv_id", "repaired_sha256"])
            id_type = batch.schema.types[0]
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], id_type), pa.array([running.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digests, f"conv_id {id_type}, repaired_sha256 string")
