"""SentencePiece ids, the filter audit and conversation repair against the library and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_rows import docs, empty
from shelfwise.llm import conversation_repair, filter_audit, piece_bpe
from shelfwise.llm.conversation_repair import Repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_library(spark, docs, empty, model_path):
    known, codec = SentencePieceProcessor(model_file=model_path), piece_bpe.PieceCodec(model_path)
    encoded = docs.select("text", piece_bpe.encoder(spark, codec)(F.col("text")).alias("ids"))
    for text, ids, decoded in encoded.select("text", "ids", piece_bpe.decoder(spark, codec)("ids")).collect():
        expected = known.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == known.decode(expected)
    assert empty.select(piece_bpe.encoder(spark, codec)(F.col("text"))).count() == 0


def test_piece_ids_of_random_strings_equal_the_library(model_path):
    known, codec = SentencePieceProcessor(model_file=model_path), piece_bpe.PieceCodec(model_path)
    rng = random.Random(3)
    pieces = [known.id_to_piece(i).replace("▁", " ") for i in range(259, known.get_piece_size())]
    for n in range(20_000):
        alphabet = (pieces, " ▁ \n\tab1é中🙂\x00ß", "aeinrst ")[n % 3]
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(25)))
        expected = known.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == expected, repr(text)
        assert codec.decode(expected) == known.decode(expected)


def audit_by_hand(rows: list[tuple], labels: dict) -> dict:
    """Every order applied document by document."""
    first: dict[str, int] = {}
    for doc, text, _ in rows:
        first[text] = min(doc, first.get(text, doc))
    counts, removed = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for doc, text, part in rows:
            words = WORD.findall(text)
            fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "D": bool(re.search("[#$%&*|]", text)),
                     "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": doc > first[text]}
            gone = False
            for step, letter in enumerate(order, 1):
                row = counts[part, order, step]
                row[3] += fails[letter] and sum(fails.values()) == 1
                if fails[letter] and not gone:
                    gone = True
                    good, toxic = labels.get(doc, (0, 0))
                    for at, value in ((1, 1), (4, good), (5, toxic)):
                        row[at] += value
                    removed[part, letter] += 1
                else:
                    row[2] += fails[letter]
                    row[0] += not gone
    return {(part, order, step): (*row, removed[part, order[step - 1]]) for (part, order, step), row in counts.items()}


def test_filter_audit_takes_earlier_counts_back(spark, docs, tmp_path):
    """Files arrive with the highest ids first, one in each micro-batch, some in a second run."""
    rows = sorted(((filter_audit.LATEST if r["doc_id"] is None else r["doc_id"], r["text"], r["source"])
                   for r in docs.collect()), key=lambda r: -r[0])
    labels = {doc: (doc % 2, int(doc % 3 == 0)) for doc in range(0, 40, 2)}
    marks = spark.createDataFrame([(doc, *marks) for doc, marks in labels.items()], "doc_id long, quality int, toxic int")
    arrived = []
    for run in (rows[:25], rows[25:]):
        for at in range(0, len(run), 5):
            some = [(None if doc == filter_audit.LATEST else doc, text, part) for doc, text, part in run[at:at + 5]]
            spark.createDataFrame(some, "doc_id long, text string, source string").coalesce(1).write.mode("append") \
                .parquet(f"{tmp_path}/docs")
        arrived += [(doc, text or "", part or "") for doc, text, part in run]
        found = filter_audit.run_audit(spark, f"{tmp_path}/docs", marks, f"{tmp_path}/counters", f"{tmp_path}/progress",
                                       expected=200, batch_bytes=1).collect()
        expected = audit_by_hand(arrived, labels)
        assert len(found) == len(expected)
        for part, order, step, *numbers in found:
            assert tuple(numbers) == expected[part, order, step]


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest edits among all there are, up to two insertions in a row."""
    found = []

    def go(at: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        if cost > 4 * len(rows):
            return  # deleting every turn is cheaper
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 3, edits + "I", inserted + 1)
        if at < len(rows):
            role, delete, truncated = rows[at]
            go(at + 1, roles, cost + 4, edits + "D", 0)
            if not delete:
                go(at + 1, roles + role, cost + 3 * truncated, edits + "K", 0)
                for other in "ua":
                    go(at + 1, roles + other, cost + 3 + 3 * truncated, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(7)
    for _ in range(300):
        rows = [(rng.choice("uuaasx"), rng.random() < 0.2, rng.random() < 0.25) for _ in range(rng.randrange(5))]
        repair = Repair()
        for row in rows:
            repair.add(*row)
        assert repair.finish() == cheapest(rows), rows


def test_decided_edits_leave_the_tree():
    rng, repair = random.Random(1), Repair()
    for _ in range(20_000):
        repair.add(rng.choice("ua"), rng.random() < 0.2, rng.random() < 0.2)
    decided = sum(map(len, repair.final))
    cost, edits = repair.finish()
    assert len(edits) - decided < 50 and edits.count("D") * 4 <= cost


def test_conversations_are_audited_and_repaired(spark):
    """Chat turns made up for the test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi!"),
            (2, None, None, None), (2, 3, "user", "and then"), (2, 4, "user", "Why?"), (2, 5, "assistant", "So."),
            (None, 0, "assistant", "Alone."), (3, 0, "user", " \t")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    audits = conversation_repair.audit_conversations(turns)
    assert {r[0]: tuple(r[1:]) for r in audits.collect()} == {
        1: (2, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 1, 2, 8, "DDKK"), None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D")}
    repaired = conversation_repair.repaired_conversations(turns, audits)
    lines = defaultdict(list)
    for conv, _, _, role, text in sorted(repaired.collect(), key=lambda r: (str(r[0]), r[1])):
        lines[conv].append(f"{role}:{text}")
    assert lines == {1: ["system:Be kind.", "user:Hello.", "assistant:Hi!"], 2: ["user:Why?", "assistant:So."],
                     None: ["user:", "assistant:Alone."]}
    assert dict(conversation_repair.conversation_digests(repaired).collect()) == {
        conv: hashlib.sha256("\n".join(said).encode()).hexdigest() for conv, said in lines.items()}
    assert conversation_repair.audit_conversations(turns.limit(0)).count() == 0
