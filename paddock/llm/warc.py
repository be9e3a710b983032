"""Web pages as WARC archives: one gzip member per record, and a reader that goes through them in order.

Pages with equal payloads are stored once. The page with the largest id keeps the payload as a ``response``
record; the others become ``revisit`` records that name it and hold only the HTTP head. The reader
decompresses bit by bit, frames records by their content length and checks their digests. It also reads
archives of other makers, compressed as a whole or record by record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import materialize

CHUNK = 1 << 16
END = b"\r\n\r\n"
RECORDS = ("file string, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary, problem string")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path if path.startswith("/") else quote(path, safe=":/@?=&%"))


def record(kind: str, record_id: str, url: str | None, refers_to: str | None, digest: str, size: int,
           payload: bytes, written_at: str) -> bytes:
    """One WARC record around an HTTP response; a revisit leaves the payload out but tells its size."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": written_at,
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url)
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD,
                   "WARC-Block-Digest": f"sha1:{base32_sha1(block)}"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + END


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", least_revisit_bytes: int = 0) -> int:
    """Write one record per page into ``*.warc.gz`` files under ``path``; returns the number of records.

    Payloads of at least ``least_revisit_bytes`` that equal each other are stored once, under the largest
    id. Null payloads count as empty. Rows that repeat the largest id are all stored in full; rows without
    an id refer to the largest one, or are stored in full if no row of the group has one. Control
    characters and blanks in addresses are percent-encoded. ``path`` must be a folder that all machines
    reach. Each task writes one archive under a name of its partition and moves it into place when it is
    complete, so a task that runs again replaces its own archive.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    rows = rows.withColumn("shared", F.when(F.col("size") >= least_revisit_bytes, F.col("digest")))
    # Only digests that occur more than once take part in the join, so it is small unless many pages repeat.
    originals = materialize(rows.where("shared IS NOT NULL").groupBy("shared").agg(
        F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(originals, "shared", "left").withColumn(
        "refers_to", F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original")))
    rows = rows.select(F.col("id").cast("string"), "url", F.col("refers_to").cast("string"), "digest", "size",
                       F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, folder = file_system(path)
    store.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_system(path)
        part = TaskContext.get().partitionId()
        unfinished, written, out = f"{folder}/_part-{part:05}-{uuid.uuid4().hex}", 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, refers_to, digest, size, payload = (column[i].as_py() for column in batch.columns)
                out = out or store.open_output_stream(unfinished, compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(member.compress(record(
                    "revisit" if refers_to else "response", f"urn:page:{page or ''}", url, f"urn:page:{refers_to}",
                    base64.b32encode(bytes.fromhex(digest)).decode(), size, payload or b"", written_at)) + member.flush())
                written += 1
        if out:
            out.close()
            store.move(unfinished, f"{folder}/part-{part:05}.warc.gz")
        yield pa.RecordBatch.from_pydict({"written": pa.array([written], pa.int64())})

    return rows.mapInArrow(write, "written long").agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]


class Inflated:
    """The decompressed bytes of a gzip file of any number of members, read as far as asked."""

    def __init__(self, source: BinaryIO):
        self.source, self.member, self.packed, self.ready = source, None, b"", bytearray()

    def more(self) -> bool:
        """Decompress one more chunk; False at the end of the file."""
        self.packed = self.packed or self.source.read(CHUNK)
        if not self.packed:
            return False
        self.member = self.member or zlib.decompressobj(31)
        self.ready += self.member.decompress(self.packed)
        self.packed, self.member = (self.member.unused_data, None) if self.member.eof else (b"", self.member)
        return True

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, fewer if the file ends before."""
        while len(self.ready) < n and self.more():
            pass
        taken = bytes(self.ready[:n])
        del self.ready[:n]
        return taken

    def take_head(self) -> bytes:
        """All bytes up to the next empty line, which is passed over; b"" at the end of the file."""
        seen = 0
        while (end := self.ready.find(END, max(0, seen - 3))) < 0:
            seen = len(self.ready)
            if not self.more():
                return self.take(seen)
        return self.take(end + len(END))[:-len(END)]


def head_fields(head: bytes) -> dict[str, str]:
    """Fields of a WARC or HTTP head by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order, as dicts with the columns of ``RECORDS`` but ``file``.

    ``problem`` is null for a sound record, ``digest`` if its bytes do not match its digest, and
    ``damaged`` for what is left of a file from the place where it cannot be read on.
    """
    stream = Inflated(source)
    try:
        while head := stream.take_head():
            fields = head_fields(head)
            if not head.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
                raise ValueError("no WARC record")
            size = int(fields["content-length"])
            block = stream.take(size)
            if len(block) < size or stream.take(len(END)) != END:
                raise EOFError("the file ends within a record")
            yield _record_row(fields, block)
    except (ValueError, EOFError, zlib.error):
        yield {"problem": "damaged"}


def _record_row(fields: dict[str, str], block: bytes) -> dict:
    kind = fields.get("warc-type")
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(END)
        http = head_fields(head)
    digests = [(fields.get("warc-block-digest", ""), block)]
    size = len(payload)
    if kind == "revisit":
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    else:
        digests.append((fields.get("warc-payload-digest", ""), payload))
    wrong = any(d.startswith("sha1:") and d[5:].upper() != base32_sha1(data) for d, data in digests)
    return {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": size, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload": None if kind == "revisit" else payload, "problem": "digest" if wrong else None}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ``*.warc.gz`` files under ``path``, one row each with the columns of ``RECORDS``.

    Spark deals whole archives to tasks by size; a task holds one record at a time besides the rows it
    passes on. ``payloads=False`` checks payloads but leaves the column null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path")
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, inner = file_system(name)
                rows, held = [], 0
                with store.open_input_stream(inner, compression=None) as source:
                    for row in read_records(source):
                        row["file"] = name
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row.get("payload") or b"") + 500
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, RECORDS)
