"""Tokens, shards, packing and fingerprints against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_rows import docs, empty
from shelfwise.llm import bpe, fingerprints, jobs, sharding
from shelfwise.llm.workers import few_rows


def test_byte_pair_ids_equal_the_reference_library_and_decode(spark, docs, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.BytePairCodec(ranks)
    encoded = docs.select("text", bpe.encoder(spark, codec)(F.col("text")).alias("ids"))
    for text, ids, decoded in encoded.select("text", "ids", bpe.decoder(spark, codec)("ids")).collect():
        assert ids == known.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()
    for text in ("one \u00a0 \u00a0 two", "one \n \n two", "one\n ", "one!\x1c  two"):
        assert codec.encode(text).tolist() == known.encode_ordinary(text)
    assert empty.select(bpe.encoder(spark, codec)(F.col("text"))).count() == 0


def test_shards_are_even_gapless_and_whole(docs, empty):
    placed = sharding.shuffle_into_shards(docs, 5, cell_rows=4)
    shards = defaultdict(list)
    for row in placed.collect():
        shards[row["shard"]].append(row["slot"])
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert placed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty()
    assert placed.count() == docs.count() and sharding.shuffle_into_shards(empty, 5).count() == 0


def test_written_shards_hold_whole_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    listed = jobs.shard_documents(spark, str(tmp_path))
    (shards,) = {os.path.dirname(os.path.dirname(file)) for file in listed.inputFiles()}
    written = spark.read.parquet(shards)
    assert written.select(docs.drop("shard").columns).exceptAll(docs.drop("shard")).isEmpty()
    assert written.count() == listed.count() == docs.count()
    expected = Counter((i, len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
                       for i, text in docs.select("doc_id", "text").collect())
    assert Counter(map(tuple, listed.select("doc_id", "size", "text_crc32").collect())) == expected


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    known = np.random.default_rng(2).hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(drawn) - 6) < 0.06 and abs(np.var(drawn) - np.var(known)) < 0.15
    big = sharding.hypergeometric(rng, 10**11, 3 * 10**11, 4 * 10**9)
    assert abs(big - 10**9) < 10**6
    rows, cells = np.array([7, 0, 5, 9]), np.array([10, 6, 5])
    matrix = np.array([sharding.partition_counts(3, rows, cells, p) for p in range(4)])
    assert (matrix.sum(axis=1) == rows).all() and (matrix.sum(axis=0) == cells).all()


def test_fingerprints_estimate_the_weighted_similarity():
    rng, gaps = np.random.default_rng(4), []
    for _ in range(60):
        a = [f"w{i}" for i in rng.zipf(1.4, 300) % 500]
        b = a[:200] + [f"w{i}" for i in rng.zipf(1.4, 100) % 500]
        x, y = Counter(a), Counter(b)
        found = [np.frombuffer(bytes.fromhex(fingerprints.weighted_samples(" ".join(t))), ">u2") for t in (a, b)]
        gaps.append(np.mean(found[0] == found[1]) - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(gaps)) < 0.02 and np.std(gaps) < 0.07


def test_long_texts_without_a_common_word_are_unlike():
    a, b = (np.frombuffer(bytes.fromhex(fingerprints.weighted_samples(" ".join(f"{x}{i}" for i in range(30_000)))), ">u2") for x in "ab")
    assert np.mean(a == b) < 0.03


def test_each_document_meets_the_next_one(docs, empty):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    beside = fingerprints.beside_next(rows, "doc_id", ["text"])
    found = beside.withColumn("edited", fingerprints.edited(F.col("text"), F.col("next_text"))).collect()
    order = sorted(((-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in rows.collect()),
                   key=lambda r: (-r[0], r[1]))
    expected = Counter()
    for (_, text), (_, following) in zip(order, order[1:] + order[:1]):
        size = len(text) // 3
        expected[text[:len(text) - size] + following[:size]] += 1
    assert Counter(r["edited"] for r in found) == expected
    assert fingerprints.beside_next(empty.select("doc_id", "text"), "doc_id", ["text"]).count() == 0


def test_tokens_are_joined_without_a_step_per_token():
    known = pa.array([b"a", b"", b"\xff\x00", None], pa.binary())
    ids = pa.array([[0, 2], None, [], [1, 0]], pa.list_(pa.int32()))
    assert bpe.joined_tokens(ids, known).to_pylist() == [b"a\xff\x00", None, b"", b"a"]
    assert bpe.joined_tokens(ids.slice(1, 2), known).to_pylist() == [None, b""]
    with pytest.raises(KeyError):
        bpe.joined_tokens(pa.array([[3]], pa.list_(pa.int32())), known)


def test_a_word_beside_a_mark_is_encoded_once():
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    codec, encoded = bpe.BytePairCodec(ranks), []
    encode = codec.encode_match
    codec.encode_match = lambda match: encoded.append(match) or encode(match)
    assert codec.encode("abba abba, abba. abba").tolist() == [
        256, 98, 97, 32, 256, 98, 97, 44, 32, 256, 98, 97, 46, 32, 256, 98, 97]
    assert encoded.count(b" abba") == 1


def test_batches_are_cut_into_few_rows():
    batch = pa.RecordBatch.from_pydict({"x": list(range(7))})
    assert [b.column(0).to_pylist() for b in few_rows(iter([batch, batch.slice(0, 0)]), 3)] == [[0, 1, 2], [3, 4, 5], [6]]
