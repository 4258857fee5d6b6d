"""Groups of near-duplicate documents, found by min-max hashing and confirmed on full shingle sets.

Each permutation of the shingles yields two signature values, its minimum and
its maximum, so half the hash evaluations suffice. Signature values are
banded; documents that agree on a band are candidates.

Equal shingle sets are collapsed first, so copies cost one row each. Within a
band's bucket every document is compared with one leader of the bucket, and
the confirmed links are joined into groups. Candidates that the leaders left
in different groups are then compared with each other directly, unless their
sizes or parity sketches prove them unlike. So no pair is skipped unless its
documents are in one group already or cannot be similar.

A text with fewer words than a shingle is one shingle. Null texts, and texts
without words, are linked with nothing. Rows that share a ``doc_id`` count as
one document. Rows without one form no groups. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shelfwise.llm.shingles import shingle_set
from shelfwise.operators.marks import marked
from shelfwise.plans.checkpoints import write_intermediate

PERMUTATIONS, BAND_VALUES, SHINGLE_WORDS = 64, 4, 5
PARITY_WORDS = 16


def min_max_bands(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """One hash per band: half of the bands hold minima, half hold maxima."""
    low = np.full(permutations.shape[1], np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(permutations.shape[1], np.uint64)
    for at in range(0, len(shingles), 512):  # so that the permuted values stay in the processor's cache
        permuted = (shingles[at:at + 512, None] ^ permutations[0]) * permutations[1]
        low = np.minimum(low, permuted.min(axis=0))
        high = np.maximum(high, permuted.max(axis=0))
    values = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    bands = np.zeros(len(values), np.uint64)
    for column in values.T:
        bands = (bands ^ (column >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + (column << np.uint64(1))
    return bands.view(np.int64)


SIGNATURE = StructType([StructField("n_shingles", LongType()), StructField("set_low", LongType()),
                        StructField("set_high", LongType()), StructField("bands", ArrayType(LongType())),
                        StructField("parity", ArrayType(LongType()))])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a set; two sets differ in at least as many shingles as their sketches in bits."""
    counts = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits(counts & 1).view(np.int64)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and parity sketches of two sets leave room for 100 * intersection >= percent * union."""
    bits = " + ".join(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(PARITY_WORDS))
    return F.expr(f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles)"
                  f" and {100 + percent} * ({bits}) <= {100 - percent} * ({a}.n_shingles + {b}.n_shingles)")


@F.pandas_udf(SIGNATURE)
def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(11)
    permutations = rng.integers(0, 2**64, (2, PERMUTATIONS), np.uint64)
    permutations[1] |= np.uint64(1)
    for texts in batches:
        rows = []
        for text in texts:
            shingles = shingle_set((text or "").encode(), SHINGLE_WORDS)
            squares = shingles * (shingles | np.uint64(1))
            rows.append((len(shingles), int(shingles.sum().view(np.int64)), int(squares.sum().view(np.int64)),
                         min_max_bands(shingles, permutations) if len(shingles) else None, parity(shingles)))
        yield pd.DataFrame(rows, columns=SIGNATURE.names)


@F.pandas_udf(BinaryType())
def packed_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set((text or "").encode(), SHINGLE_WORDS).tobytes() for text in texts], dtype=object)


def similar(percent: int):
    """Whether two packed sets have 100 * intersection >= percent * union."""
    @F.pandas_udf("boolean")
    def test(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = 0
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
            out.append(100 * both >= percent * (len(a) + len(b) - both) > 0)
        return pd.Series(out, dtype=bool)

    return test


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose documents' full shingle sets are similar."""
    pairs = write_intermediate(pairs, "candidates")
    # Only texts of documents in a pair are moved, and few others.
    members = write_intermediate(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "members")
    texts = marked(docs, members, ["doc"], bits=32).filter("marked").groupBy("doc").agg(F.min("text").alias("text"))
    sets = write_intermediate(texts.select("doc", packed_shingles("text").alias("shingles")), "shingles")
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    return write_intermediate(
        pairs.join(left, "a").join(right, "b").filter(similar(percent)("of_a", "of_b")).select("a", "b"), "links")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over the links (a, b)."""
    edges = write_intermediate(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")) \
        .select("node", F.least("node", "root").alias("root"))
    while True:
        roots = write_intermediate(roots, "roots")
        # Take the least root among the neighbours, then the root's own root.
        near = edges.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")) \
            .agg(F.min("root").alias("near"))
        far = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        step = write_intermediate(
            roots.join(near, "node").join(far, "root")
            .select("node", F.least("near", "far", "root").alias("root"), F.col("root").alias("old")), "roots")
        roots = step.select("node", "root")
        if step.filter("root != old").isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the document's group."""
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    signed = write_intermediate(docs.select("doc", signature("text").alias("s")).select("doc", "s.*"), "signatures")
    key = ["n_shingles", "set_low", "set_high"]
    full = signed.filter("n_shingles > 0 and doc is not null")
    sets = write_intermediate(full.groupBy(*key).agg(F.min("doc").alias("rep"), F.min("bands").alias("bands"),
                                                     F.min("parity").alias("parity")), "sets")

    entries = sets.select("rep", F.posexplode("bands").alias("band", "value"))
    buckets = write_intermediate(entries.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"),
                                 "buckets")
    met = write_intermediate(entries.join(buckets, ["band", "value"]), "met")
    # The original of many edited copies meets more documents than any of the copies do, so it leads.
    meets = met.groupBy("rep").agg(F.sum("n").alias("meets"))
    leaders = met.join(meets, "rep").groupBy("band", "value").agg(F.max(F.struct("meets", "rep")).alias("most")) \
        .select("band", "value", F.col("most.rep").alias("leader"))
    shared = write_intermediate(met.drop("n").join(leaders, ["band", "value"]), "shared")
    pair = [F.least("rep", "leader").alias("a"), F.greatest("rep", "leader").alias("b")]
    marks, met_leader = sets.select("rep", "n_shingles", "parity"), shared.filter("rep != leader").select(*pair).distinct()
    likely = met_leader.join(marks.alias("x"), F.expr("a = x.rep")).join(marks.alias("y"), F.expr("b = y.rep")) \
        .filter(may_be_similar("x", "y", percent)).select("a", "b")
    links = confirmed(likely, docs, percent)
    roots = connected(links)

    # Within each bucket, documents outside its largest group meet all those of other groups.
    grouped = shared.join(roots.select(F.col("node").alias("rep"), "root"), "rep", "left") \
        .select("band", "value", "rep", F.coalesce("root", "rep").alias("root"))
    sizes = grouped.groupBy("band", "value", "root").count()
    split = write_intermediate(
        sizes.groupBy("band", "value").agg(F.max(F.struct("count", "root")).alias("most"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select("band", "value", F.col("most.root").alias("largest")), "buckets")
    members = write_intermediate(grouped.join(split, ["band", "value"])
                                 .join(sets.select("rep", "n_shingles", "parity"), "rep"), "members")
    across = members.filter("root != largest").alias("x").join(members.alias("y"), (
        F.expr("x.band = y.band and x.value = y.value and x.root != y.root and (y.root = y.largest or y.rep < x.rep)")
        & may_be_similar("x", "y", percent)))
    more = confirmed(across.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct(),
                     docs, percent)
    if not more.isEmpty():
        roots = connected(links.union(more))

    groups = sets.join(roots.select(F.col("node").alias("rep"), "root"), "rep", "left") \
        .select(*key, F.coalesce("root", "rep").alias("component_id"))
    groups = write_intermediate(groups, "groups")
    found = signed.select("doc", *key).join(groups, key, "left")
    return found.select(F.col("doc").alias("doc_id"), "n_shingles",
                        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, one row an id; rows without id stay."""
    groups = near_duplicate_groups(docs, percent, id_col, text_col)
    removed = write_intermediate(groups.filter("component_id != doc_id").select(F.col("doc_id").alias(id_col)).distinct(),
                                 "removed")
    left = docs.join(removed, id_col, "left_anti")
    first = F.row_number().over(Window.partitionBy(id_col, F.when(F.col(id_col).isNull(), F.xxhash64(text_col)))
                                .orderBy(text_col))
    return left.withColumn("_copy", first).filter(F.col("_copy").eqNullSafe(1) | F.col(id_col).isNull()).drop("_copy")
