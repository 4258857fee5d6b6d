"""Removal of lines that repeat an earlier line of the corpus, by an exact set-similarity join.

A line is its set of distinct lower-case words. Two lines are alike when the
Jaccard similarity of their sets is at least ``percent``; the later one, in
the order of document id and line number, is removed. Lines without words stay.

Words are ordered from rare to frequent, with counts over the whole corpus.
Alike lines must share a word among their first few (the prefix), so lines
are joined on prefix words only, and length, position and a parity sketch of
the sets rule out most pairs before full word sets are compared.

Equal sets are collapsed: a set enters the join once, at its first place. Of
the lines with one prefix word, those whose sketch resembles the first of them
are compared with that one alone. Lines for which every such comparison fails
are then compared with all, so no match is lost while a large family of
variants costs one pair a line.

The words are joined in several passes, a part of them at a time, so that only
one part's rows take room on disk. Full word sets are made and sent only for
lines that stand in a pair, picked out of the texts by a bitmap.

Null texts have no lines. Rows that share an id count as one document, and
rows without one are left as they are. An empty table gives an empty result.
Word sets are made with numpy, many lines at once; built-in expressions join
and compare them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shingles import mix, word_places
from shelfwise.operators.marks import marked
from shelfwise.plans.checkpoints import write_intermediate

_BLANK = r"[\x20\x09-\x0D]+"
#: Word counts are kept by hash slot, so that their table has a fixed size.
RARITY_SLOTS = 1 << 18
#: Characters of text whose words are handled at once.
BLOCK = 200_000
#: Parts of the words that are joined one after the other.
PASSES = 4


def words_of(line: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(line), _BLANK), ""))


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts of the rows (doc, text), some ``BLOCK`` characters at a time."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield ids[start:end], texts[start:end].to_pylist()


def rarity_table(docs: DataFrame) -> np.ndarray:
    """Logarithmic counts of the corpus's words, by hash slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, np.int64)
        for _, texts in text_blocks(batches):
            hashes, _ = word_places("\n".join(texts).lower().encode())
            counts += np.bincount((hashes % np.uint64(RARITY_SLOTS)).astype(np.int64), minlength=RARITY_SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    found = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(RARITY_SLOTS)
    table[found["slot"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(127, 3 * np.log2(table + 1)).astype(np.uint64)


def line_sets(rarity: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from rows (doc, text) to the word sets of their lines, as ``SETS`` describes them.

    Words are integers, rare ones first: the rarity above 56 bits of hash.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            raw = "\n".join(texts).lower().encode()
            hashes, starts = word_places(raw)
            breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
            line = np.searchsorted(breaks, starts)
            number = (rarity[(hashes % np.uint64(RARITY_SLOTS)).astype(np.int64)] << np.uint64(56)) | (hashes >> np.uint64(8))
            order = np.lexsort((number, line))
            line, number = line[order], number[order]
            new = np.ones(len(line), bool)
            new[1:] = (line[1:] != line[:-1]) | (number[1:] != number[:-1])
            line, number = line[new], number[new]
            sizes = np.bincount(line, minlength=len(breaks) + 1)
            lines = np.flatnonzero(sizes)
            if len(lines) == 0:
                continue
            n = sizes[lines]
            first = np.cumsum(n) - n
            bit = np.uint64(1) << (number & np.uint64(63))
            half = (number & np.uint64(64)) == 0
            # Alike sets share a word among the first n - ceil(share * n) + 1. Very short ones are alike only if equal.
            prefix = np.where(100 * n >= percent * (n + 1), n + (-n * percent) // 100 + 1, 0)
            at = np.arange(len(number)) - np.repeat(first, n)
            # Where each text's lines begin; a text follows the one before it after a line break.
            before = np.cumsum([0] + [text.count("\n") + 1 for text in texts])
            doc = np.searchsorted(before, lines, side="right") - 1
            columns = [
                pa.array(ids[doc]), pa.array((lines - before[doc]).astype(np.int32)),
                pa.array(np.add.reduceat(mix(number), first).view(np.int64)), pa.array(n.astype(np.int32)),
                pa.array(np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), first).view(np.int64)),
                pa.array(np.bitwise_xor.reduceat(np.where(half, np.uint64(0), bit), first).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *prefix]).astype(np.int32)),
                                         pa.array((number[at < np.repeat(prefix, n)] >> np.uint64(8)).astype(np.uint32).view(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "line", "of", "n", "bits", "more_bits", "prefix"])

    return sets


#: The place of a line, a hash of its set, the set's size, its 128 parity bits (two sets differ in at
#: least as many words as bits) and its rarest words, as 32 bits of their hash.
SETS = "doc {}, line int, of long, n int, bits long, more_bits long, prefix array<int>"


def bits_apart(a: str, b: str) -> str:
    return f"(bit_count({a}bits ^ {b}bits) + bit_count({a}more_bits ^ {b}more_bits))"


def precedes(a: str, b: str) -> str:
    return f"({a}.doc < {b}.doc or ({a}.doc = {b}.doc and {a}.line < {b}.line))"


def beside_first(entries: DataFrame, percent: int) -> DataFrame:
    """Lines that share a word, with whether they come first there (``leads``) or resemble the first one (``settled``)."""
    within = Window.partitionBy("word")
    rows = entries.withColumns({"size": F.count(F.lit(1)).over(within),
                                "first": F.min(F.struct("doc", "line", "bits", "more_bits", "n")).over(within)}).filter("size > 1")
    return rows.withColumns({
        "leads": F.expr("first.doc = doc and first.line = line"),
        "settled": F.expr(f"100 * least(first.n, n) >= {percent} * greatest(first.n, n) and "
                          f"{100 + percent} * {bits_apart('', 'first.')} <= {100 - percent} * (n + first.n)")}) \
        .drop("first", "size")


def in_passes(entries: DataFrame, pairs_among: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``pairs_among`` finds among lines that share a word, for one part of the words after the other."""
    return reduce(DataFrame.union, [
        write_intermediate(pairs_among(entries.filter(F.pmod("word", F.lit(PASSES)) == part)).distinct(), "pairs")
        for part in range(PASSES)])


def similar_lines(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per line to remove, with an earlier line like it.

    Columns: ``doc``, ``line``, ``like_doc``, ``like_line`` and ``similarity``.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    sets = write_intermediate(docs.mapInArrow(line_sets(rarity_table(docs), percent),
                                              SETS.format(docs.schema["doc"].dataType.simpleString())), "sets")

    # Equal sets: every place but the first is a repeat.
    key = ["of", "bits", "more_bits"]
    classes = write_intermediate(sets.groupBy(*key).agg(
        F.min(F.struct("doc", "line", "n", "prefix")).alias("first"), F.count(F.lit(1)).alias("copies")), "classes")
    repeats = sets.select("doc", "line", *key).join(
        classes.filter("copies > 1").select(*key, F.col("first.doc").alias("like_doc"), F.col("first.line").alias("like_line")), key) \
        .filter("doc != like_doc or line != like_line") \
        .select("doc", "line", "like_doc", "like_line", F.lit(1.0).alias("similarity")).distinct()

    once = classes.select("first.*", "bits", "more_bits")
    entries = once.select("doc", "line", "n", "bits", "more_bits", F.posexplode("prefix").alias("at", "word"))

    # The overlap needed is at least 2 * percent / (100 + percent) of the smaller set, so a shared word stands early in it.
    early = f"{100 + percent} * (if(e.n <= l.n, e.n - e.at, l.n - l.at)) >= {2 * percent} * least(e.n, l.n)"
    alike = (f"{early} and 100 * least(e.n, l.n) >= {percent} * greatest(e.n, l.n)"
             # The words from the shared one on must suffice for the overlap needed.
             f" and {100 + percent} * (least(e.at, l.at) + least(e.n - e.at, l.n - l.at)) >= {percent} * (e.n + l.n)"
             f" and {100 + percent} * {bits_apart('e.', 'l.')} <= {100 - percent} * (e.n + l.n)")
    same = f"e.word = l.word and {precedes('e', 'l')}"
    pair = ["l.doc", "l.line", F.col("e.doc").alias("like_doc"), F.col("e.line").alias("like_line"), "l.settled"]

    def first_pairs(part: DataFrame) -> DataFrame:
        rows = beside_first(part, percent)
        return rows.alias("l").join(rows.alias("e"), F.expr(f"{same} and if(l.settled, e.leads, {alike})")).select(*pair)

    pairs = in_passes(entries, first_pairs)
    found = compared(pairs.drop("settled").distinct(), docs, percent)
    open_lines = write_intermediate(pairs.filter("settled").select("doc", "line").distinct()
                                    .join(found, ["doc", "line"], "left_anti"), "open")
    if not open_lines.isEmpty():
        # Only the words of these lines are gathered again.
        words = write_intermediate(entries.join(open_lines, ["doc", "line"], "left_semi").select("word").distinct(), "open-words")

        def other_pairs(part: DataFrame) -> DataFrame:
            rows = beside_first(part.join(words, "word", "left_semi"), percent)
            rest = rows.filter("settled").join(open_lines, ["doc", "line"], "left_semi")
            return rest.alias("l").join(rows.alias("e"), F.expr(f"{same} and {alike} and not e.leads")).select(*pair[:4])

        found = found.union(compared(in_passes(entries, other_pairs).distinct(), docs, percent))
    return repeats.union(found).groupBy("doc", "line").agg(
        F.min(F.struct("like_doc", "like_line", "similarity")).alias("like")).select("doc", "line", "like.*")


def lines_in(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Place and text of the lines that stand in ``pairs``, and of a few others.

    The places are marked in a bitmap of two bytes a pair, so that other lines
    are left out where they are read.
    """
    places = pairs.select(F.inline(F.array(F.struct("doc", "line"), F.struct(F.col("like_doc").alias("doc"), F.col("like_line").alias("line")))))
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return marked(lines, places, ["doc", "line"]).filter("marked").select("doc", "line", "text")


def compared(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of lines whose full word sets are alike, with their similarity."""
    pairs = write_intermediate(pairs, "pairs")
    # Sets travel as one text each, which takes half the room of an array of words.
    words = write_intermediate(lines_in(pairs, docs).select("doc", "line", F.array_join(words_of(F.col("text")), " ").alias("words"))
                               .dropDuplicates(["doc", "line"]), "words")
    like = words.select(F.col("doc").alias("like_doc"), F.col("line").alias("like_line"), F.col("words").alias("like_words"))
    both = F.size(F.array_intersect("words", "like_words"))
    return write_intermediate(
        pairs.join(words, ["doc", "line"]).join(like, ["like_doc", "like_line"])
        .withColumns({name: F.split(name, " ") for name in ("words", "like_words")})
        .withColumn("similarity", both / (F.size("words") + F.size("like_words") - both))
        .filter(F.col("similarity") * 100 >= percent)
        .select("doc", "line", "like_doc", "like_line", "similarity"), "alike")


def remove_similar_lines(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                         text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; documents stay, even when emptied.

    ``removed_col`` names a column to add or replace: the lines removed, each with the earlier line like it.
    """
    gone = similar_lines(docs, percent, id_col, text_col).groupBy(F.col("doc").alias("_doc")) \
        .agg(F.sort_array(F.collect_list(F.struct("line", "like_doc", "like_line", "similarity"))).alias("_removed"))
    gone = write_intermediate(gone.withColumn("_gone", F.col("_removed.line")), "gone")
    removed = [F.coalesce("_removed", F.array()).alias(removed_col)] if removed_col else []
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    columns = [name for name in docs.columns if name != removed_col]
    return docs.join(gone, docs[id_col] == gone["_doc"], "left").withColumn(
        text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept)).select(*columns, *removed)
