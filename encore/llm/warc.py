"""Web archives (WARC 1.1) as a Spark data source, and pages stored in them once per content.

``spark.read.format("warc").load(folder)`` plans a partition per archive file.
Every record is a gzip member of its own, so a reader unpacks a record's headers
first, tests the pushed-down predicates on them, and skips to the next member
without unpacking a payload that the predicates or the schema have no use for.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Column, and the record header that holds it.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} {'long' if c == 'payload_length' else 'string'}" for c in HEADERS) + ", payload binary"

#: Headers of the stored HTTP answer.
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

#: What a revisit record claims: the payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes after which a task starts another archive, and that a reader fetches to see a record's headers.
ARCHIVE_BYTES, PEEK = 256 << 20, 16 << 10


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def member(record: bytes) -> bytes:
    """A record as a gzip member that tells its own length, so that readers can skip it."""
    packer = zlib.compressobj(5, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(packed) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """The bytes of one record.  A revisit carries headers alone."""
    body = HTTP + (row["payload"] or b"" if row["record_type"] != "revisit" else b"")
    lines = [f"{header}: {clean(row[column])}" for column, header in HEADERS.items() if row.get(column) is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + body + b"\r\n\r\n"


def clean(value: object) -> str:
    """A header value on one line."""
    return re.sub(r"[\r\n]+", " ", str(value))


def parsed(head: bytes) -> dict[str, str]:
    """A record's headers by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


@dataclass
class Archive(InputPartition):
    """One archive file."""

    path: str


@dataclass
class Written(WriterCommitMessage):
    """The archives a task has finished."""

    names: list[str]


class WarcSource(DataSource):
    """The ``warc`` format: a folder of ``.warc.gz`` files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added; write to a new folder or use mode append")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality on header columns; Spark keeps the rest."""
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) and len(f.attribute) == 1 else None
            if column in HEADERS and column != "payload_length" and isinstance(f, (EqualTo, In)):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        """The committed archives.  A folder without commits, from elsewhere, is read whole."""
        store, path = located(self.path)
        files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.is_file]
        commits = [f for f in files if f.endswith(".commit")]
        names = [n for c in commits for n in json.loads(store.open_input_stream(c).read())]
        found = [f"{path}/{n}" for n in names] if commits else [f for f in files if f.endswith(".warc.gz")]
        return [Archive(f) for f in sorted(found)] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = located(self.path)
        with store.open_input_file(partition.path) as f:
            at, end = 0, f.size()
            while at < end:
                f.seek(at)
                peek = f.read(PEEK)
                start, size = opened(peek)
                unpacker = zlib.decompressobj(-15)
                text, rest = b"", peek[start:]

                def more(length: int, at: int = at) -> bytes:
                    found = f.read(length)
                    if not found:
                        raise ValueError(f"{partition.path} ends within the record that starts at byte {at}")
                    return found

                while b"\r\n\r\n" not in text and not unpacker.eof:
                    text += unpacker.decompress(rest, 4096)
                    rest = unpacker.unconsumed_tail or (b"" if unpacker.eof else more(PEEK))
                headers = parsed(text.partition(b"\r\n\r\n")[0])
                row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                wanted = all(row[c] in values for c, values in self.wanted.items())
                if size is None or wanted and "payload" in self.columns:
                    parts = [text]
                    while not unpacker.eof:
                        parts.append(unpacker.decompress(rest or more(1 << 20)))
                        rest = b""
                    text = b"".join(parts)
                    check = unpacker.unused_data[:8]
                    while len(check) < 8:
                        check += more(8 - len(check))
                    if struct.unpack("<II", check) != (zlib.crc32(text), len(text) & 0xFFFFFFFF):
                        raise ValueError(f"{partition.path} holds a damaged record at byte {at}")
                    size = size or f.tell() - at - max(0, len(unpacker.unused_data) - 8)
                if wanted:
                    if "payload" in self.columns:
                        body = text.partition(b"\r\n\r\n")[2][: int(headers.get("content-length", 0))]
                        row["payload"] = body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP/") else body
                    row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
                    yield tuple(row[c] for c in self.columns)
                at += size
                if at > end:
                    raise ValueError(f"{partition.path} ends within its last record")


def opened(peek: bytes) -> tuple[int, int | None]:
    """Where a gzip member's data starts, and the member's length if it tells."""
    if len(peek) < 18 or peek[:2] != b"\x1f\x8b":
        raise ValueError("not a gzip member, or one that was cut short")
    flags, at, size = peek[3], 10, None
    if flags & 4:
        extra = peek[12 : 12 + struct.unpack_from("<H", peek, 10)[0]]
        at = 12 + len(extra)
        if extra[:2] == b"sl":
            size = struct.unpack_from("<I", extra, 4)[0]
    for flag in (8, 16):  # a file name, a comment
        at = peek.index(b"\0", at) + 1 if flags & flag else at
    return at + 2 * bool(flags & 2), size


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> Written:
        """Write a task's records.  Names are new for each attempt, so a lost one leaves nothing that counts."""
        store, path = located(self.path)
        store.create_dir(path, recursive=True)
        names: list[str] = []
        out = None
        for row in rows:
            if out is None:
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                out = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
            out.write(member(record(row.asDict())))
            if out.tell() >= ARCHIVE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = located(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{uuid.uuid4().hex}.commit") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of a folder of archives.  Without ``payload`` in ``columns`` no payload is unpacked."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc")
    if columns:
        kinds = {c.split()[0]: c for c in SCHEMA.split(", ")}
        reader = reader.schema(", ".join(kinds[c] for c in columns))
    return reader.load(path)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write one record for each page, storing equal contents once.

    The page with the smallest ``page_id`` of those with equal ``html`` is a
    ``response`` record; the others ``revisit`` it.  A null ``html`` counts as
    empty, a null ``url`` is left out.  Rows that repeat a ``page_id`` with equal
    contents are all responses or all revisits.  Other columns are ignored.

    Contents are compared by length and SHA-1.  The smallest ids are found from
    partial minima, so a content that a third of all pages share is no burden to
    one task, and the join back may split it.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "sha1": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long"),
    })
    first = stored.groupBy("sha1", "payload_length").agg(F.min("page_id").alias("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first"))
    records = stored.join(first, ["sha1", "payload_length"]).select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"),
        F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name("first")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def base32(sha1):
    """A hexadecimal SHA-1 in base 32: 40 bits are 10 digits before and 8 after."""
    parts = [F.lpad(F.conv(F.substring(sha1, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_of(record_id):
    """The page id in a record id that ``archive_pages`` wrote."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
