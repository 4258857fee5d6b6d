"""Duplicates, lines, archives, lists, toxicity and quality against brute force on small rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from corpus_rows import docs, empty
from shelfwise.llm import host_quality, jobs, line_dedup, near_dedup, toxicity, url_lists, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    rows = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    root = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r["doc_id"] is None or (r["n_shingles"], r["component_id"]) == (len(rows[r["doc_id"]]), root[r["doc_id"]])
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").dropna().collect()) == sorted(set(root.values()))
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_repeated_lines_equal_all_pairs(docs, empty):
    lines = []
    for doc, text in sorted({(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None and r["text"]}):
        lines += [((doc, i), {w for w in re.split(r"[\x20\x09-\x0D]+", line.lower()) if w})
                  for i, line in enumerate(text.split("\n"))]
    lines = [(place, words) for place, words in lines if words]
    expected = {place for n, (place, words) in enumerate(lines)
                if any(100 * len(words & earlier) >= 75 * len(words | earlier) for _, earlier in lines[:n])}
    found = {(r["doc"], r["line"]) for r in line_dedup.similar_lines(docs).collect()}
    assert found == expected and len(found) > 5
    cleaned = line_dedup.remove_similar_lines(docs.withColumn("removed", F.lit(1)), removed_col="removed")
    assert cleaned.columns == [*docs.columns, "removed"] and cleaned.count() == docs.count()
    assert sum(len(r["removed"]) for r in cleaned.dropDuplicates(["doc_id"]).dropna(subset="doc_id").collect()) == len(found)
    assert line_dedup.similar_lines(empty).count() == 0


def test_short_lines_go_when_they_repeat_exactly(spark, tmp_path):
    rows = [(1, "Share this page\n\nfirst words"), (2, "other words\n\nshare this page"), (3, "Share this\nSHARE this page")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = {1: rows[0][1], 2: "other words\n", 3: "Share this"}
    assert dict(line_dedup.remove_similar_lines(documents).collect()) == left
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.similar_document_lines(spark, str(tmp_path)).collect()}
    assert {i: r["text_sha256"] for i, r in found.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in left.items()}
    assert {i: [tuple(x) for x in r["removed"]] for i, r in found.items()} == {1: [], 2: [(2, 1, 0, 1.0)], 3: [(1, 1, 0, 1.0)]}


def test_only_lines_in_pairs_are_fetched(spark):
    # Lines are made up for the test.
    docs = spark.range(50).selectExpr("id as doc", "array_join(transform(sequence(0, 39), i -> concat('line ', id, ' ', i)), '\n') as text")
    pairs = spark.createDataFrame([(d, 3, d - 1, 30) for d in range(1, 50)], "doc long, line int, like_doc long, like_line int")
    found = {(r["doc"], r["line"]): r["text"] for r in line_dedup.lines_in(pairs, docs).collect()}
    asked = {(d, 3) for d in range(1, 50)} | {(d, 30) for d in range(49)}
    assert asked <= set(found) and len(found) < 600
    assert all(text == f"line {doc} {line}" for (doc, line), text in found.items())


def test_archives_round_trip(spark):
    page = "<p>" + "made up " * 40
    rows = [(3, "http://a.example/", page), (1, None, page), (2, "http://b.example/x y", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", page + "é"), (None, "u", page)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_warc(pages, folder, roll_bytes=300)
    again = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    warc.write_warc(pages.repartition(5), again, roll_bytes=300)
    files = [{file.name: file.read_bytes() for file in Path(root).glob("*.warc.gz")} for root in (folder, again)]
    assert files[0] == files[1] and len(files[0]) > 1
    assert manifest.agg(F.sum("records")).first()[0] == 7 and manifest.count() > 1
    found = {(r["id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
             for r in warc.read_warc(spark, folder).collect()}
    assert found == {(i, "revisit" if i == 3 else "response", 1 if i == 3 else None, len((t or "").encode()),
                      hashlib.sha256((t or "").encode()).hexdigest()) for i, _, t in rows}


def test_lists_count_as_they_stood_at_the_fetch(spark):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    entries = spark.createDataFrame([
        ("spam", "bad.example", day(10), True), ("spam", "bad.example", day(200), False),
        ("spam", "bad.example", day(50), True), ("ads", "x.bad.example", day(20), True), ("ads", None, day(1), True)],
        "list string, host string, at timestamp, listed boolean")
    captures = spark.createDataFrame([
        (1, "http://x.bad.example/a", day(9)), (2, "https://me@X.BAD.example:80/", day(30)), (3, "http://bad.example", day(10)),
        (4, "http://bad.example/", day(200)), (5, "http://notbad.example/", day(30)), (6, None, day(30)),
        (7, "http://bad.example/", None)], "page_id long, url string, fetched_at timestamp")
    found = {r["page_id"]: r["lists"] for r in url_lists.blocked_captures(captures, entries).collect()}
    assert found == {1: [], 2: ["ads", "spam"], 3: ["spam"], 4: [], 5: [], 6: [], 7: []}
    assert url_lists.blocked_captures(captures.limit(0), entries).count() == 0


def test_toxicity_on_held_out_documents(spark, docs):
    folder = data_dir("sf0.1")
    scored = jobs.score_document_toxicity(spark, folder).filter("held_out").join(jobs.table(spark, folder, "labels"), "doc_id")
    rows = [(r["score"], r["toxic"], r["predicted"]) for r in scored.collect()]
    toxic, clean = np.array([s for s, t, _ in rows if t]), np.array([s for s, t, _ in rows if not t])
    assert np.mean(toxic[:, None] > clean[None]) > 0.93
    assert np.mean([t for _, t, p in rows if p]) > 0.9
    model = toxicity.fit(["you made up insult", "kind words"] * 30, [1, 0] * 30)
    found = toxicity.score_toxicity(docs, model).select("toxicity.score").collect()
    assert all(0 <= r[0] <= 1 for r in found) and toxicity.fit([], []).document_scores([np.zeros(0)])[0] < 0.01


def test_toxic_words_late_in_lines_and_texts_train_the_field():
    # Texts and insults are made up for the test.
    kind = [" ".join(f"word{(i * 7 + j) % 50}" for j in range(250)) for i in range(120)]
    late = [f"{text} {'insult' if i < 60 else 'slander'}" for i, text in enumerate(kind)]
    model = toxicity.fit(late + kind, [1] * 120 + [0] * 120, max_lines=60)
    for word in ("insult", "slander"):
        (chances,) = model.token_chances([f"word1 word2 {word} word3"])
        assert chances.argmax() == 2 and chances[2] > 0.5


def test_quality_measures_equal_plain_counts(docs, empty):
    rows = host_quality.judge_documents(docs, keep=["doc_id", "text"]).collect()
    assert len(rows) == docs.count() and host_quality.judge_documents(empty).count() == 0
    for r in rows:
        text, q = r["text"] or "", r["quality"]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in windows} if len(windows) < 500 else {}
        covered = {j for i, w in enumerate(windows) if seen.get(w, 1) > 1 for j in range(i, i + 8)}
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert q["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_few_documents_are_judged_by_the_prior(spark):
    rows = [("good", i % 20 == 0) for i in range(2000)] + [("bad", i % 10 != 0) for i in range(2000)] + [("new", True)]
    rates = {r["host"]: r["rate"] for r in host_quality.host_rates(
        spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert abs(rates["good"] - 0.05) < 0.01 and abs(rates["bad"] - 0.9) < 0.01 and rates["new"] < 0.9
