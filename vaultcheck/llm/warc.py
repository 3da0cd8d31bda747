"""WARC archives in Zstandard with a dictionary of their own.

Each archive starts with a skippable frame that holds a dictionary trained on the archive's
first records; every record is then a frame of its own, so a reader can start at any record.
Payloads that occur more than once are stored once: the record with the smallest id is the
response, the others are revisits that refer to it.

Executors hand the finished frames to Spark's text writer, which puts them on any store Spark
can write. That writer needs a separator between values; an empty skippable frame serves as
one, which every Zstandard decoder passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Frames are handed to Spark's writer in this many values per archive.
ARCHIVE_CHUNKS = 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("page_id long, target_uri string, record_type string, payload_bytes long, "
                 "payload_digest string, refers_to long, intact boolean")


def archive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                    html: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """One record per page: id, url, payload, digest and the page it revisits, if any.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest
    id keeps its payload and the others refer to it. NULL html is an empty payload. Rows that
    repeat the smallest id all keep theirs; a page without an id revisits whatever id there is.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    revisits = (F.octet_length("payload") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(first, "sha1").select(
        "page_id", "url", "sha1", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisits, F.col("first_id")).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"))


def _record_uri(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _record(row, date: str) -> bytes:
    revisit = pd.notna(row.refers_to)
    block = HTTP_HEAD if revisit else HTTP_HEAD + row.payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: {_record_uri(row.page_id)}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row.sha1)).decode()}",
            f"Payload-Length: {row.payload_bytes}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if pd.notna(row.page_id):
        head.append(f"Page-ID: {int(row.page_id)}")
    if row.url is not None:
        # A line break in an address would start a new header field.
        head.append("WARC-Target-URI: " + "".join(c if c >= " " else f"%{ord(c):02X}" for c in row.url))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_uri(int(row.refers_to))}",
                 f"Refers-To-Page-ID: {int(row.refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 8), records, k=256, d=8)
    except zstandard.ZstdError:  # too few or too uniform records to learn from
        return None


def _first_records(records: Iterator[bytes], size: int) -> list[bytes]:
    """The next records, of ``size`` bytes or more together, to train a dictionary on."""
    out, total = [], 0
    for record in records:
        out.append(record)
        total += len(record)
        if total >= size and len(out) >= 64:
            break
    return out


def write_archives(records: DataFrame, path: str, dictionary_bytes: int = 65_536, training_bytes: int = 2_000_000,
                   archive_bytes: int = 128 * 2**20, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write the records of ``archive_records`` as ``.warc.zst`` archives below ``path``.

    A partition starts a new archive after ``archive_bytes``, so an archive is larger by one record and
    its dictionary at most. The dictionary is trained on the archive's first ``training_bytes`` of records;
    the others are compressed as they pass. An archive with too few records to train on has none.
    """

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = (_record(row, date) for batch in batches for row in batch.itertuples(index=False))
        while first := _first_records(waiting, training_bytes):
            waiting = chain(first, waiting)
            trained = _dictionary(first, dictionary_bytes)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
            chunk, chunks, written = bytearray(), 0, 0
            if trained is not None:
                data = trained.as_bytes()
                chunk += struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
            for record in waiting:
                frame = compressor.compress(record)
                chunk += frame
                written += len(frame)
                if written >= archive_bytes or len(chunk) >= archive_bytes // ARCHIVE_CHUNKS:
                    yield pd.DataFrame({"frame": [bytes(chunk)]})
                    chunk.clear()
                    chunks += 1
                    if written >= archive_bytes or chunks == ARCHIVE_CHUNKS:
                        break
            # Spark's writer starts a file after a number of values, so each archive gets as many.
            if chunks < ARCHIVE_CHUNKS:
                yield pd.DataFrame({"frame": [bytes(chunk)] + [b""] * (ARCHIVE_CHUNKS - chunks - 1)})

    spark = records.sparkSession
    written = records.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    written.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", ARCHIVE_CHUNKS).text(path)
    _name_archives(spark, path)
    return path


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the written files the name ending that WARC tools look for."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for file in store.listStatus(folder):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            store.rename(file.getPath(), hadoop.Path(folder, name.removesuffix(".txt") + ".warc.zst"))


def _open_archive(content: bytes) -> io.BufferedReader:
    magic, size = struct.unpack_from("<II", content)
    trained = None
    if magic == DICTIONARY_MAGIC:
        trained = zstandard.ZstdCompressionDict(content[8:8 + size])
        content = memoryview(content)[8 + size:]
    reader = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(content, read_across_frames=True)
    return io.BufferedReader(reader, 1 << 20)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Header fields and block of each record of one archive, in order."""
    if not content:
        return
    stream = _open_archive(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            fields[name.decode()] = value.decode()
        fields["block"] = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives below ``path``.

    Length and digest of a response are taken from the payload as read, and ``intact`` says
    whether its header agrees; a revisit has both from its header. ``with_payload`` adds the
    payload bytes (NULL for revisits).
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                out: list[tuple] = []
                for r in parse_archive(content):
                    digest, length = r["WARC-Payload-Digest"].removeprefix("sha1:"), int(r["Payload-Length"])
                    payload, intact = None, True
                    if r["WARC-Type"] == "response":
                        payload = r["block"].partition(b"\r\n\r\n")[2]
                        stated = (digest, length)
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        length = len(payload)
                        intact = stated == (digest, length)
                    ids = [int(r[k]) if k in r else None for k in ("Page-ID", "Refers-To-Page-ID")]
                    out.append((ids[0], r.get("WARC-Target-URI"), r["WARC-Type"], length, digest, ids[1], intact)
                               + ((payload,) if with_payload else ()))
                    if len(out) == 2000:
                        yield _frame(out)
                        out = []
                if out:
                    yield _frame(out)

    def _frame(out: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(out, columns=names)
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")
    names = [column.split()[0] for column in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(rows, schema)
