"""WARC archives: writing records, making monolithic archives seekable, and reading them back.

A monolithic archive is one gzip stream over a whole file, so reaching a record means inflating all before it. The
normaliser inflates such a stream once, writes each record as a gzip member of its own, and keeps a sidecar table of the
members' offsets. Any record can then be read on its own, and readers of plain gzip still see the same bytes.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.llm.common import whole_text

MIN_REVISIT_BYTES = 100
STEP = 1 << 16
END = "\r\n\r\n"
INDEX = ("source string, archive string, offset long, size long, record_id string, record_type string, "
         "target_uri string, payload_digest string, payload_bytes long, refers_to string")


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "1970-01-01T00:00:00Z", rows_per_file: int = 5000) -> None:
    """Write a WARC record for each row of ``pages`` to new monolithic ``.gz`` archives in folder ``path``.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the smallest id is written as a
    response; the others revisit it and carry no payload. Smaller payloads are always responses. Payloads are UTF-8;
    null is an empty payload. A null id counts as larger than any other.
    """
    payload = whole_text(payload_column)
    url = F.coalesce(F.col(f"`{url_column}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.regexp_replace(url, r"[\r\n]+", " ").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    # Small payloads are never joined; a key of their own keeps the many empty pages from meeting in one task.
    key = F.when(F.col("size") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(F.concat_ws(" ", F.lit("small"), "id", "url"))
    rows = rows.withColumn("key", key).join(first.withColumnRenamed("digest", "key"), "key", "left")
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("first")))),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)))
    # The text writer ends each row with lineSep, which is how a record ends.
    (rows.select(F.concat(header, F.lit(END), body).alias("value")).write.option("lineSep", END)
     .option("compression", "gzip").option("maxRecordsPerFile", rows_per_file).text(path))


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated stream: header fields in lower case, and the whole record's bytes."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        at = 0
        while (head := held.find(b"\r\n\r\n", at)) >= 0:
            lines = bytes(held[at:head]).decode("utf-8", "replace").split("\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
            end = head + 4 + int(fields.get("content-length", 0)) + 4
            if end > len(held):
                break
            yield fields, bytes(held[at:end])
            at = end
        del held[:at]
    if held.strip():
        raise ValueError(f"the archive ends inside a record: {bytes(held[:80])!r}")


def _inflated(content: bytes) -> Iterator[bytes]:
    """The stream of a gzip file, in steps; it may have several members."""
    left, at = memoryview(content), 0
    while at < len(left):
        stream = zlib.decompressobj(31)
        while at < len(left) and not stream.eof:
            yield stream.decompress(left[at:at + STEP])
            at = min(at + STEP, len(left)) - len(stream.unused_data)
        if not stream.eof:
            raise ValueError("the archive's gzip stream is cut off")


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in folder ``source`` with one gzip member a record, and return their index.

    Folder ``target`` gets an archive for each source file and ``index``, a Parquet table of every record: ``archive``,
    ``offset`` and ``size`` of its member, and its main header fields. A file is written under a name of the attempt
    and then renamed, so a task that runs again leaves whole archives. A damaged archive raises an error.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                archive = posixpath.basename(name).removesuffix(".gz").removesuffix(".txt") + ".warc.gz"
                part, rows, offset = f"{folder}/.{archive}-{TaskContext.get().taskAttemptId()}", [], 0
                with store.open_output_stream(part, compression=None) as out:
                    for fields, record in _records(_inflated(content)):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        rows.append((name, archive, offset, len(member), fields.get("warc-record-id"), fields.get("warc-type"),
                                     fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                                     int(fields.get("x-payload-length", fields.get("content-length", 0))), fields.get("warc-refers-to")))
                        offset += len(member)
                store.move(part, f"{folder}/{archive}")
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "content")
    files.mapInPandas(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_records(index: DataFrame, target: str) -> DataFrame:
    """``index`` with the ``payload`` of each record, read at its member's offset."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(target)
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                with store.open_input_file(f"{folder}/{archive}") as file:
                    for at in range(0, len(rows), 200):
                        some = rows.iloc[at:at + 200]
                        record = [zlib.decompress(file.read_at(n, o), 31) for o, n in zip(some["offset"], some["size"])]
                        yield some.assign(payload=[r[r.index(b"\r\n\r\n") + 4:-4] for r in record])

    return index.mapInPandas(read, f"{INDEX}, payload binary")
