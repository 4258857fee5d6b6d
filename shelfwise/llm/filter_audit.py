"""How document filters interact: what each removes, alone and after the others, in every order.

Five filters look at a document: fewer than 50 words (A), fewer than 65 distinct
words in 100 (B), more than 5 capitals A-Z in 100 characters (C), any of ``#$%&*|``
(D), and a text that a document with a smaller id has too (E). What a document
fails is a mask of five bits, and counts of documents by part and mask answer
every question about orders.

The documents arrive as a stream of files. Whether E fails can change while it
runs: the state of each text is the smallest id so far and what its document was
counted as. When a smaller id arrives, that count is taken back and the document
counted anew as a copy. So the counters are sums of changes, right after every
micro-batch and independent of the order of files. A stopped run resumes from
its checkpoint. Some ``TEXTS_PER_KEY`` texts share a key of the state store, for
each key costs a call.

Copies that meet in one batch of rows are settled there: only the smallest id
goes to the text's state and the others are dealt over all keys, so a text that
fills a third of the corpus does not burden one task.

Null texts count as empty, null parts as an empty string. A document without an
id is later than all others. Documents that share id and text are copies of each
other only if a smaller id has the text. Documents without labels are neither good nor
toxic. Without documents there are no rows.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Id of documents without one.
LATEST = (1 << 63) - 1
#: Texts that share a key of the state store, and texts held as Python strings at once.
TEXTS_PER_KEY, TEXTS = 64, 200
#: Bytes of files taken up by one micro-batch.
BATCH_BYTES = 64 << 30

_SYMBOLS = re.compile(r"[#$%&*|]")
_ALL_BUT_CAPITALS = bytes(sorted(set(range(256)) - set(range(65, 91))))

CHANGES = "part string, mask int, documents long, good long, toxic long"


def failures(text: str) -> tuple[int, bytes]:
    """The filters A to D that a text fails, as bits, and its digest."""
    raw = text.encode()
    words = raw.split()  # at ASCII white space only
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
              100 * len(raw.translate(None, _ALL_BUT_CAPITALS)) > 5 * len(text), bool(_SYMBOLS.search(text)))
    return sum(bit << i for i, bit in enumerate(failed)), hashlib.blake2b(raw, digest_size=16).digest()


def measure(keys: int):
    """A function from rows (doc, part, text) to (doc, part, mask, key, digest); settled copies have no digest."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_pylist()
            found = [failures(text) for at in range(0, len(docs), TEXTS) for text in batch.column(2).slice(at, TEXTS).to_pylist()]
            first: dict[bytes, int] = {}
            for doc, (_, digest) in zip(docs, found):
                first[digest] = min(doc, first.get(digest, doc))
            rows = [(mask | COPY, doc % keys, None) if doc > first[digest] else (mask, int.from_bytes(digest[:7]) % keys, digest)
                    for doc, (mask, digest) in zip(docs, found)]
            masks, places, digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(places, pa.int64()),
                 pa.array(digests, pa.binary())], ["doc", "part", "mask", "key", "digest"])

    return measured


def follow_texts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters that new documents bring to the texts of one key.

    The state holds of each text its smallest id, and the counts of the
    documents with that id by part: mask, documents, good, toxic.
    """
    changes = defaultdict(lambda: [0, 0, 0])

    def count(part: str, mask: int, *numbers: int) -> None:
        change = changes[part, mask]
        for i, number in enumerate(numbers):
            change[i] += number

    texts = pickle.loads(state.get[0]) if state.exists else {}
    for frame in frames:
        for doc, part, mask, digest, good, toxic in zip(
                *(frame[c].tolist() for c in ("doc", "part", "mask", "digest", "good", "toxic"))):
            if digest is None:
                count(part, mask, 1, good, toxic)
                continue
            first, holders = texts.get(digest, (None, {}))
            if first is not None and doc > first:
                count(part, mask | COPY, 1, good, toxic)
                continue
            if doc != first:
                for held, (held_mask, *numbers) in holders.items():  # counted as originals until now
                    count(held, held_mask, *(-number for number in numbers))
                    count(held, held_mask | COPY, *numbers)
                holders = {}
            count(part, mask, 1, good, toxic)
            _, n, n_good, n_toxic = holders.get(part, (mask, 0, 0, 0))
            texts[digest] = doc, holders | {part: (mask, n + 1, n_good + good, n_toxic + toxic)}
    state.update((pickle.dumps(texts),))
    rows = [(part, mask, *numbers) for (part, mask), numbers in changes.items() if any(numbers)]
    yield pd.DataFrame(rows, columns=["part", "mask", "documents", "good", "toxic"])


def count_failures(docs: DataFrame, labels: DataFrame, keys: int, part_col: str = "source") -> DataFrame:
    """Changes to the counts of documents by part and mask, from a stream of ``docs`` (doc_id, text and the part).

    ``keys`` is the number of keys that share the texts.
    ``labels`` is a table (doc_id, quality, toxic); of repeated ids, a 1 counts.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LATEST)).alias("doc"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    masks = rows.mapInArrow(measure(keys), "doc long, part string, mask int, key long, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(
        *[F.max((F.col(c) == 1).cast("long")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))])
    labelled = masks.join(marks, "doc", "left").fillna(0, ["good", "toxic"])
    return labelled.groupBy("key").applyInPandasWithState(
        follow_texts, CHANGES, "texts binary", "append", GroupStateTimeout.NoTimeout)


def run_audit(spark: SparkSession, files: str, labels: DataFrame, counters: str, checkpoint: str, expected: int,
              part_col: str = "source", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Count all Parquet files that match ``files`` and have not been counted yet; returns the audit.

    ``counters`` is the folder of changes to the counts and ``checkpoint`` the progress
    of the stream; a later run with both goes on where this one ended. ``expected``
    is about how many documents there will be, the same in all these runs: it sets
    the number of keys and changes no result.
    """
    schema = spark.read.parquet(files).schema
    docs = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(files)
    count_failures(docs, labels, expected // TEXTS_PER_KEY + 1, part_col).writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .outputMode("append").trigger(availableNow=True).start(counters).awaitTermination()
    return filter_orders(spark.read.schema(CHANGES).parquet(counters))


def filter_orders(changes: DataFrame) -> DataFrame:
    """What each filter removes in every order, by part, from changes to the counts of masks.

    One row per ``part``, ``filter_order`` and ``step``; the filter is the letter at
    that step. ``kept`` documents are left after it and ``removed`` go there;
    ``redundant`` ones fail it but went earlier; ``unique_fails`` fail nothing else;
    ``good_lost`` and ``toxic_lost`` are the removed ones with these labels; and
    ``shapley`` adds up what the filter removes over all orders.
    """
    numbers = ["documents", "good", "toxic"]
    counts = changes.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in numbers])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *numbers)).alias("counts"))  # 32 masks at most
    steps = [(order, step + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:step]))
             for order in map("".join, permutations(FILTERS)) for step, letter in enumerate(order)]
    orders = changes.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")

    def total(number: str, where: str):
        return F.expr(f"aggregate(filter(counts, c -> {where}), 0L, (sum, c) -> sum + {number})")

    gone = "c.mask & own != 0 and c.mask & earlier = 0"
    return parts.join(F.broadcast(orders)).select(  # 600 rows, whatever the documents
        "part", "filter_order", "step",
        total("c.documents", "c.mask & (own | earlier) = 0").alias("kept"), total("c.documents", gone).alias("removed"),
        total("c.documents", "c.mask & own != 0 and c.mask & earlier != 0").alias("redundant"),
        total("c.documents", "c.mask = own").alias("unique_fails"),
        total("c.good", gone).alias("good_lost"), total("c.toxic", gone).alias("toxic_lost"),
        # Of all orders, the filter comes first among those that a document fails in one of as many.
        total(f"c.documents * {len(steps) // len(FILTERS)} div bit_count(c.mask)", "c.mask & own != 0").alias("shapley"))
