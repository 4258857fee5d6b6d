"""WARC archives of captured pages: a deterministic sharded writer and a reader.

The writer range-sorts the records by id. Each task writes its range to files
that end once their compressed size passes ``roll_bytes``. A file is written
under a temporary name and renamed when complete; the task's manifest rows
list finished files only, and readers follow the manifest, so what a lost
executor left behind is never read. Headers and digests are regenerated, and
record ids and dates follow from the data, so a rerun with as many
shuffle partitions gives the same files.

Of records with equal payloads of at least ``MIN_REVISIT`` bytes the one with
the smallest id is stored in full; the others are revisit records that refer
to it. Null payloads count as empty. Rows that
share an id are written one after the other. Rows without id are written
first and neither refer nor are referred to.

Files go through pyarrow's file systems, so the folder may be a mounted
``file:`` path or any store that pyarrow can open by its URI.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.checkpoints import write_intermediate

MIN_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORD = ("id long, url string, record_type string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")

#: Stretches of the id column whose rows are counted to find even ranges.
CELLS = 8192


def record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One gzip member holding a response record, or a revisit record where ``refers_to`` is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " else "%20" for c in url or "")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
               f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        headers[6:6] = [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def in_even_ranges(sent: DataFrame, counted: DataFrame, column: str) -> DataFrame:
    """``sent`` in partitions that hold successive ranges of a long column, with near equal counts of ``counted`` rows.

    The borders follow from exact counts over ``CELLS`` equal stretches of the
    column, not from a sample, so the same rows always lie in the same partition.
    Nulls are in the first one.
    """
    spark = sent.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    low, high = counted.agg(F.min(column), F.max(column)).first()
    width = 1 if low is None else (high - low) // CELLS + 1
    cell = F.expr(f"({column} - {low or 0}) div {width}")
    counts = sorted(counted.dropna(subset=[column]).groupBy(cell.alias("cell")).count().collect())
    total, before, places = sum(n for _, n in counts), 0, []
    for at, n in counts:
        places.append((at, before * parts // total))
        before += n
    placed = sent.withColumn("cell", cell).join(
        F.broadcast(spark.createDataFrame(places, "cell long, part int")), "cell", "left")  # CELLS rows at most
    return placed.repartitionById(parts, F.coalesce("part", F.lit(0))).drop("cell", "part")


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", roll_bytes: int = 256 << 20, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row under ``folder``; returns the manifest (``file``, ``records``, ``bytes``)."""
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    digests = write_intermediate(
        rows.filter((F.octet_length("payload") >= MIN_REVISIT) & F.col("id").isNotNull())
        .select("id", F.sha2("payload", 256).alias("digest")), "digests")
    firsts = write_intermediate(
        digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "firsts")
    revisits = write_intermediate(
        digests.join(firsts, "digest").filter("id != first").select("id", "first").distinct(), "revisits")
    # What a page refers to travels to its range as a row of its own, ahead of the page.
    notes = revisits.select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                            "first")
    sent = rows.withColumn("first", F.lit(None).cast("long")).unionByName(notes)
    ranged = in_even_ranges(sent, rows, "id").sortWithinPartitions("id", F.col("first").isNull(), "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task = TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        done, out, written, records, noted = [], None, 0, 0, (None, None)

        def close() -> None:
            out.close()
            name = f"pages-{part:05d}-{len(done):05d}.warc.gz"
            store.move(f"{root}/{name}.{attempt}.open", f"{root}/{name}")
            done.append((name, records, written))

        for batch in batches:
            for page, url, payload, first in zip(*(column.to_pylist() for column in batch.columns)):
                if first is not None:
                    noted = (page, first)
                    continue
                if out is None:
                    name = f"pages-{part:05d}-{len(done):05d}.warc.gz.{attempt}.open"
                    out, written, records = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                refers_to = noted[1] if noted[0] == page and len(payload) >= MIN_REVISIT else None
                record = warc_record(page, url, payload, hashlib.sha256(payload).hexdigest(), refers_to, date)
                out.write(record)
                written, records = written + len(record), records + 1
                if written >= roll_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes"), row)) for row in done],
                                         pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    manifest = f"{folder}/manifest"
    ranged.mapInArrow(write, MANIFEST).write.mode("errorifexists").parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive."""
    with gzip.GzipFile(fileobj=stream) as archive, io.BufferedReader(archive, 1 << 20) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while (line := lines.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            if lines.read(4) != b"\r\n\r\n":
                raise ValueError("a WARC record is cut short")
            yield headers, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest lists; digests are checked against the blocks.

    Columns: ``id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload, also for revisits), ``refers_to``
    and ``payload`` (null for revisits).
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def number(uri: str) -> int | None:
        digits = uri.removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in parse_records(stream):
                        if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
                            raise ValueError(f"{name}: a block does not match its digest")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["WARC-Type"] == "revisit"
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: a payload does not match its digest")
                        rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                     length, digest, number(headers["WARC-Refers-To"]) if revisit else None,
                                     None if revisit else payload))
                        size += len(block)
                        if size >= 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                             schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                     schema=schema)

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(files, "file").mapInArrow(read, RECORD)
