"""Web archives (WARC) as a Spark data source, with repeated payloads stored once.

``spark.read.format("warc")`` plans one partition for about PARTITION_BYTES of
files.  Each record is a gzip member of its own.  The reader inflates its
headers first, tests them against the filters that Spark pushes down, and skips
the rest of a record unless its payload is asked for.  A schema given to
``read`` chooses the columns; without ``payload`` no payload is decoded.

Files end in ``.warc.gz``.  A file is never split, so writers should close one
before it grows past what a task can read; this writer starts another after
FILE_BYTES.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
BATCH_RECORDS = 10_000
PIECE_BYTES = 1 << 16
HEADER_PIECE_BYTES = 1 << 11
# Rows with the same payload are spread over this many join keys.
SPREAD = 64

SCHEMA = ("record_id string, record_type string, target_uri string, warc_date string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary")
# Columns and the record headers that hold them.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "warc_date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
COLUMNS = {header.lower(): column for column, header in HEADERS.items()}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
MANIFEST = ".manifest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member whose ``sl`` field holds its compressed and
    plain length, so that readers can skip it."""
    deflater = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflater.compress(data) + deflater.flush()
    length = len(body) + 32
    if max(length, len(data)) >= 1 << 32:
        start = b"\x1f\x8b\x08\0" + bytes(5) + b"\xff"
    else:
        start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(data))
    return start + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class Member:
    """One gzip member of a file, inflated piece by piece."""

    def __init__(self, source: io.BufferedReader, start: int) -> None:
        source.seek(start)
        self.source, self.start = source, start
        self.waiting = source.read(HEADER_PIECE_BYTES)
        self.inflater = zlib.decompressobj(31)
        field = self.waiting[10:24]
        known = self.waiting[3:4] == b"\x04" and field[:6] == struct.pack("<H2sH", 12, b"sl", 8)
        self.length = struct.unpack("<I", field[6:10])[0] if known else None

    def read(self, most: int) -> bytes:
        """The next piece of at most ``most`` bytes; nothing at the end."""
        while not self.inflater.eof:
            self.waiting = self.waiting or self.source.read(PIECE_BYTES)
            piece = self.inflater.decompress(self.waiting, most)
            if not piece and not self.waiting:
                raise ValueError(f"the record at byte {self.start} is cut off")
            self.waiting = self.inflater.unconsumed_tail
            if piece:
                return piece
        return b""

    def end(self) -> int:
        """Where the next member starts."""
        if self.length is not None:
            return self.start + self.length
        while self.read(PIECE_BYTES):
            pass
        return self.source.tell() - len(self.inflater.unused_data)


def fields_of(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is not one."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(source: io.BufferedReader, size: int, wanted: Callable[[dict], bool], decode: bool) -> Iterator[dict]:
    """The records of a file whose headers are ``wanted``, as columns.

    With ``decode`` they have their payload, which is checked against its
    digest; a revisit has none.  ``payload_bytes`` is the length of the full
    payload by the HTTP headers, also of a revisit, and null without them.
    """
    start = 0
    while start < size:
        member = Member(source, start)
        data = bytearray()

        def read_to_blank_line(begin: int) -> int:
            while (found := data.find(BLANK_LINE, begin)) < 0 and (piece := member.read(HEADER_PIECE_BYTES)):
                data.extend(piece)
            return found

        split = read_to_blank_line(0)
        if split < 0 or not data.startswith(b"WARC/"):
            raise ValueError(f"no record at byte {start}")
        fields = fields_of(bytes(data[:split]))
        record = {column: fields.get(name) for name, column in COLUMNS.items()}
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        if wanted(record):
            begin, stop = split + 4, split + 4 + int(fields["content-length"])
            if fields.get("content-type", "").startswith("application/http"):
                found = read_to_blank_line(begin)
                length = fields_of(bytes(data[begin:found])).get("content-length")
                record["payload_bytes"] = int(length) if length else None
                begin = found + 4
            if decode and record["record_type"] != "revisit":
                while piece := member.read(PIECE_BYTES):
                    data.extend(piece)
                record["payload"] = bytes(data[begin:stop])
                if record["payload_digest"] and base32_sha1(record["payload"]) != record["payload_digest"]:
                    raise ValueError(f"the payload of {record['record_id']} is damaged")
            yield record
        start = member.end()


def record_bytes(row: dict) -> bytes:
    """A response or revisit record with its headers; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (row["payload"] or b"")
    values = {**row, "record_id": f"<{row['record_id']}>", "payload_digest": f"sha1:{row['payload_digest']}",
              "refers_to": row["refers_to"] and f"<{row['refers_to']}>",
              "target_uri": row["target_uri"] and UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", row["target_uri"])}
    lines = ["WARC/1.1", *(f"{header}: {values[column]}" for column, header in HEADERS.items() if values[column])]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


@dataclass
class Files(InputPartition):
    """Files that one task reads, with their sizes."""
    files: list[tuple[str, int]]


@dataclass
class Written(WriterCommitMessage):
    """Names of the files that a task wrote."""
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes records to files of their own for each attempt at a task.  A
    manifest then names those of the attempts that counted."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, base = fs.FileSystem.from_uri(self.path)
        names, target = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if target is None:
                    system.create_dir(base, recursive=True)
                    names.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    target = system.open_output_stream(f"{base}/{names[-1]}", compression=None)
                target.write(gzip_member(record_bytes(batch.slice(i, 1).to_pylist()[0])))
                if target.tell() >= FILE_BYTES:
                    target.close()
                    target = None
        if target is not None:
            target.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, base = fs.FileSystem.from_uri(self.path)
        system.create_dir(base, recursive=True)
        with system.open_output_stream(f"{base}/{uuid.uuid4().hex}{MANIFEST}") as target:
            target.write("".join(f"{name}\n" for message in messages if message for name in message.names).encode())


class WarcReader(DataSourceReader):
    """Reads the records of a folder's files, or of those its manifests name."""

    def __init__(self, path: str, schema: StructType, verify: bool) -> None:
        self.path, self.schema, self.verify = path, schema, verify
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In, IsNotNull, StringStartsWith)) and condition.attribute[0] in HEADERS:
                self.filters.append(condition)
            else:
                yield condition

    def wanted(self, record: dict) -> bool:
        for condition in self.filters:
            value = record[condition.attribute[0]]
            if value is None or not (
                    isinstance(condition, IsNotNull)
                    or isinstance(condition, EqualTo) and value == condition.value
                    or isinstance(condition, In) and value in condition.value
                    or isinstance(condition, StringStartsWith) and value.startswith(condition.value)):
                return False
        return True

    def partitions(self) -> list[Files]:
        system, base = fs.FileSystem.from_uri(self.path)
        found = {info.base_name: info for info in system.get_file_info(fs.FileSelector(base))}
        names = [name for name in found if name.endswith(".warc.gz")]
        if manifests := [info.path for name, info in found.items() if name.endswith(MANIFEST)]:
            names = [name for path in manifests for name in system.open_input_stream(path).read().decode().split()]
        groups, filled = [Files([])], 0
        for name in sorted(names):
            if filled and filled + found[name].size > PARTITION_BYTES:
                groups.append(Files([]))
                filled = 0
            groups[-1].files.append((found[name].path, found[name].size))
            filled += found[name].size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema = to_arrow_schema(self.schema)
        decode = self.verify or "payload" in schema.names
        rows, held = [], 0
        for path, size in partition.files:
            with system.open_input_file(path) as file, io.BufferedReader(file, 1 << 20) as source:
                for record in read_records(source, size, self.wanted, decode):
                    rows.append({name: record.get(name) for name in schema.names})
                    held += len(rows[-1].get("payload") or b"")
                    if len(rows) == BATCH_RECORDS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


class WarcSource(DataSource):
    """The ``warc`` format.  Option ``verify`` checks every wanted payload
    against its digest, also where the payload itself is not asked for."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self.options.get("verify", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base32 of 40 hex digits: 5 of them make 4 letters."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records_of_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """A record for each row of ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest ``page_id`` is a response and the others revisit it.  A null
    html is empty.  Rows that repeat the largest id are responses too; so are
    rows without an id where no other row has their payload's group.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"),
                        F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).alias("part"))
    # One payload can fill much of the table: first one row for each part of
    # its pages, then the latest page of all parts.
    large = rows.where(F.octet_length("payload") >= min_bytes)
    parts = large.groupBy("same", "part").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    groups = parts.groupBy("same").agg(F.max("latest").alias("latest"), F.sum("n").alias("n")).where("n > 1")
    latest = parts.select("same", "part").join(groups.select("same", "latest"), "same")
    urn = "concat('urn:page:', coalesce(cast({} as string), 'none'))"
    revisits = F.expr("latest is not null and not page_id <=> latest")
    return rows.join(latest.hint("merge"), ["same", "part"], "left").select(
        F.expr(urn.format("page_id")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(written_at).alias("warc_date"),
        base32_of_hex(F.sha1("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisits, F.expr(urn.format("latest"))).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored pages, read the archives back with every payload
    checked, and return each page's record."""
    register(spark)
    path = new_work_dir(spark, "web_archive")
    records_of_pages(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    columns = "record_id string, record_type string, payload_digest string, payload_bytes long, refers_to string"
    records = spark.read.format("warc").schema(columns).option("verify", "true").load(path)
    page = "try_cast(substring_index({}, ':', -1) as long)"
    return records.select(F.expr(page.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.expr(page.format("refers_to")).alias("refers_to"))
