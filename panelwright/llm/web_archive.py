"""WARC files as a Spark data source, for reading and writing.

``spark.read.format("warc").load(folder)`` gives a row per record.  Each file is a
partition.  The reader parses a record's headers first and applies the pushed-down
filters on record type and other headers to them; a record that fails, or whose
payload is not among the selected columns, is passed over without decoding its payload.
Name the columns you need with ``.schema(...)``.

Every record is a gzip member of its own.  Archives written here note the member's
length in its header (subfield ``SL``), so the reader can skip to the next record; in
other archives, compressed or not, it reads on to the record's end.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema

from panelwright.llm.storage import file_system, stored

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_length long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 16
#: Bytes within which a record's own header ends.
LONGEST_HEADER = 1 << 24


def _line(value: str) -> str:
    """A header value on one line; nothing else in it changes."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict) -> bytes:
    """One record as a gzip member; a revisit leaves its payload out but keeps its length."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http + (b"" if row["record_type"] == "revisit" else payload)
    lines = ["WARC/1.1"] + [f"{name}: {_line(row[column])}" for column, name in HEADERS.items() if row.get(column) is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    plain = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(3, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(plain) + deflate.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHI", 8, b"SL", 4, len(body))
    return head + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


class _Member:
    """The bytes of one record, inflated as far as they are asked for."""

    def __init__(self, file, length: int | None):
        self.file, self.inflate = file, zlib.decompressobj(-zlib.MAX_WBITS if length is not None else 31)
        self.left, self.ready = length, b""

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.inflate.unconsumed_tail
        if not data:
            data = self.file.read(PIECE if self.left is None else min(PIECE, self.left))
            if self.left is not None:
                self.left -= len(data)
        out = self.inflate.decompress(data, PIECE) if data else self.inflate.flush()
        self.ready += out
        return bool(data or out)

    def until(self, mark: bytes, within: int = LONGEST_HEADER) -> bytes | None:
        """The bytes before ``mark``, which are taken; nothing is taken if it is not within so many bytes."""
        while (at := self.ready.find(mark, 0, within)) < 0:
            if len(self.ready) >= within or not self.more():
                return None
        found, self.ready = self.ready[:at], self.ready[at + len(mark):]
        return found

    def take(self, n: int) -> bytes:
        parts, have = [self.ready], len(self.ready)
        self.ready = b""
        while have < n and self.more():
            parts.append(self.ready)
            have += len(self.ready)
            self.ready = b""
        data = b"".join(parts)
        self.ready = data[n:]
        if len(data) < n:
            raise EOFError("archive ends inside a record")
        return data[:n]

    def close(self) -> None:
        """Go to the next record."""
        if self.left is not None:
            self.file.seek(self.left + 8, io.SEEK_CUR)
            return
        while not self.inflate.eof:
            self.ready = b""
            if not self.more() and not self.inflate.eof:
                raise EOFError("archive ends inside a record")
        self.file.seek(-len(self.inflate.unused_data), io.SEEK_CUR)


class _Plain:
    """The bytes of one record of an uncompressed archive."""

    def __init__(self, file):
        self.file, self.start, self.size = file, file.tell(), 0

    def until(self, mark: bytes, within: int = LONGEST_HEADER) -> bytes | None:
        data, start = b"", self.file.tell()
        while mark not in data:
            piece = self.file.read(min(4096, within - len(data)))
            if not piece:
                self.file.seek(start)
                return None
            data += piece
        found = data.partition(mark)[0]
        self.file.seek(start + len(found) + len(mark))
        return found

    def take(self, n: int) -> bytes:
        data = self.file.read(n)
        if len(data) < n:
            raise EOFError("archive ends inside a record")
        return data

    def close(self) -> None:
        self.file.seek(self.start + self.size)


def _open_record(file) -> _Member | _Plain | None:
    start = file.tell()
    head = file.read(12)
    if not head.strip():
        return None
    if head[:2] != b"\x1f\x8b":
        file.seek(start)
        return _Plain(file)
    if head[3] == 4:
        extra = file.read(struct.unpack("<H", head[10:12])[0])
        if extra[:4] == b"SL\x04\x00" and len(extra) == 8:
            return _Member(file, struct.unpack("<I", extra[4:])[0])
    file.seek(start)
    return _Member(file, None)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file, wanted, with_payload: bool) -> Iterator[dict]:
    """Rows of an open archive whose header columns satisfy ``wanted``."""
    while (record := _open_record(file)) is not None:
        lines = record.until(b"\r\n\r\n")
        if lines is None:
            raise EOFError("archive ends inside a record's header")
        head = _fields(lines)
        size = int(head.get("content-length", 0))
        if isinstance(record, _Plain):
            record.size = file.tell() - record.start + size + 4
        row = {column: head.get(name.lower()) for column, name in HEADERS.items()}
        if wanted(row):
            row["payload_length"] = size
            if head.get("content-type", "").startswith("application/http"):
                http = record.until(b"\r\n\r\n", size)
                if http is not None:  # without an empty line, the whole block is the payload
                    size -= len(http) + 4
                    row["payload_length"] = int(_fields(http).get("content-length", size))
            if with_payload:
                row["payload"] = record.take(size)
            yield row
        record.close()


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) else None
            if column in HEADERS:
                self.tests.append((column, f))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        for column, f in self.tests:
            value = row[column]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value \
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self):
        system, path = file_system(self.path)
        info = system.get_file_info(path)
        found = [info] if info.is_file else system.get_file_info(FileSelector(path, recursive=True))
        hidden = lambda x: x.path[len(path):].lstrip("/").startswith(("_", "."))
        return [_File(x.path) for x in found if x.is_file and x.size and not hidden(x)] or [_File("")]

    def read(self, partition):
        if not partition.path:
            return
        system, _ = file_system(self.path)
        names, target = self.schema.names, to_arrow_schema(self.schema)
        rows, size = [], 0
        with system.open_input_file(partition.path) as raw, io.BufferedReader(raw, PIECE) as file:
            for row in read_records(file, self.wanted, "payload" in names):
                rows.append({name: row.get(name) for name in names})
                size += len(row.get("payload") or b"") + 500
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, target)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, target)


@dataclass
class _Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under ``_attempts``; files of tasks that succeeded are moved out of it at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        system, path = file_system(self.path)
        system.create_dir(f"{path}/_attempts", recursive=True)
        name = f"{path}/_attempts/{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(name, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record_bytes(row))
        return _Written(name)

    def commit(self, messages):
        system, _ = file_system(self.path)
        for message in messages:
            if message is not None:
                system.move(message.path, message.path.replace("/_attempts/", "/"))


class WarcDataSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self._uri(), schema)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are added to, not overwritten; use mode('append')")
        return WarcWriter(self._uri())

    def _uri(self) -> str:
        path = self.options["path"].rstrip("/")
        return path if ":" in path.split("/")[0] else f"file://{path}"


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Records, in the data source's schema, for rows (page_id, url, html).

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the smallest
    page_id is a response and the others refer to it.  Null html is empty.  Rows that
    repeat that smallest page_id are responses too; a null page_id has an empty record id.
    """
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_length": F.octet_length("payload").cast("long")})
    # Stored, so that Spark can split the join of a page found in a large part of the crawl.
    firsts = stored(rows.filter(F.col("payload_length") >= least_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated_payloads")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.join(firsts, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit("1970-01-01T00:00:00Z").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.when(again, name(F.col("first"))).alias("refers_to"),
        "payload_length", F.when(~again, F.col("payload")).alias("payload"))
