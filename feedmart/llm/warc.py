"""WARC archives: a Spark data source that reads and writes them, and archiving of web pages.

A reader gets one task per archive file. It parses a record's headers first, tests the filters
that Spark pushed down on them, and decodes the payload only of records that pass, and only if the
payload is asked for. Archives are compressed record by record. Each compressed record starts
with its own length (the gzip extra field ``sl``), so that a reader can jump over the rest of it.
"""

from __future__ import annotations

import datetime as dt
import operator
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.llm.groupjoin import join_groups
from feedmart.session import ship_library, work_area

# Columns of the data source that hold a record header as written, null where it is missing.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
# Tests on headers that the reader applies itself.
TESTS = {ds.EqualTo: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge,
         ds.LessThan: operator.lt, ds.LessThanOrEqual: operator.le, ds.In: lambda x, values: x in values,
         ds.StringStartsWith: str.startswith, ds.IsNotNull: lambda x, _: True}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = b"\r\n\r\n"
ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 4 << 20


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


class Record:
    """One record of an open archive: its headers, and its block when asked for."""

    def __init__(self, file, at: int):
        self.file, self.at = file, at
        file.seek(at)
        first = file.read(4096)
        self.read, self.data, self.skip = len(first), b"", 0
        self.inflate = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        if self.inflate and first[3] & 4 and first[12:16] == b"sl\x08\x00":
            self.skip = struct.unpack_from("<I", first, 16)[0]
        self._add(first, 2048)
        while BREAK not in self.data:
            if not self._more(2048):
                raise ValueError(f"no WARC record at byte {at}")
        self.start = self.data.index(BREAK) + 4
        self.headers = _headers(self.data[:self.start])
        self.end = self.start + int(self.headers.get("content-length", 0))

    def _add(self, raw: bytes, most: int) -> None:
        self.data += self.inflate.decompress(raw, most) if self.inflate else raw

    def _more(self, most: int = 1 << 20) -> bool:
        """Read on; False at the end of the record or the file."""
        if self.inflate and (self.inflate.unconsumed_tail or self.inflate.eof):
            self._add(self.inflate.unconsumed_tail, most)
            return not self.inflate.eof
        self.file.seek(self.at + self.read)
        raw = self.file.read(1 << 18)
        self.read += len(raw)
        self._add(raw, most)
        return bool(raw)

    def block(self) -> bytes:
        while len(self.data) < self.end and self._more():
            pass
        if len(self.data) < self.end:
            raise ValueError(f"the WARC record at byte {self.at} is cut short")
        return self.data[self.start:self.end]

    def next(self) -> int:
        """Where the next record starts; nothing is decoded if the record tells its length."""
        if not self.inflate:
            return self.at + self.end + 4
        if self.skip:
            return self.at + self.skip
        while not self.inflate.eof:
            self.data = b""
            if not self._more() and not self.inflate.eof:
                raise ValueError(f"the WARC record at byte {self.at} is cut short")
        return self.at + self.read - len(self.inflate.unused_data)


def records(file, size: int) -> Iterator[Record]:
    at = 0
    while at < size:
        record = Record(file, at)
        yield record
        at = record.next()


def _payload(record: Record, decode: bool) -> tuple[int | None, bytes | None]:
    """Length and bytes of the payload. A revisit has none of its own, but may tell the length."""
    kind, web = record.headers.get("warc-type"), "application/http" in record.headers.get("content-type", "")
    if not decode and not web:
        return record.end - record.start, None
    block = record.block() if decode or kind == "revisit" else b""
    if kind == "revisit":
        length = _headers(block).get("content-length")
        return int(length) if length else None, None
    if not decode:
        while BREAK not in record.data[record.start:] and record._more(2048):
            pass
        head = record.data.find(BREAK, record.start)
        return record.end - head - 4 if head >= 0 else 0, None
    payload = block.split(BREAK, 1)[-1] if web else block
    return len(payload), payload


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.filters = path, schema.fieldNames(), []
        self.schema = schema

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for f in filters:
            if type(f) in TESTS and f.attribute[0] in HEADERS:
                self.filters.append((HEADERS[f.attribute[0]].lower(), TESTS[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[ds.InputPartition]:
        store, path = _store(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path))
        return [ds.InputPartition((f.path, f.size)) for f in files
                if re.search(r"\.warc(\.gz)?$", f.base_name) and f.base_name[0] not in "._"]

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(name in headers and test(headers[name], value) for name, test, value in self.filters)

    def read(self, partition: ds.InputPartition | None) -> Iterator[pa.RecordBatch]:
        types = {**{name: pa.string() for name in HEADERS}, "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, types[name]) for name in self.columns])
        measured, decode, rows, size = "payload_bytes" in self.columns, "payload" in self.columns, [], 0
        if partition is None:  # no archives at all
            return
        path, length = partition.value
        with _store(self.path)[0].open_input_file(path) as file:
            for record in records(file, length):
                if not self._wanted(record.headers):
                    continue
                row = {name: record.headers.get(header.lower()) for name, header in HEADERS.items()}
                if measured or decode:
                    row["payload_bytes"], row["payload"] = _payload(record, decode)
                rows.append({name: row[name] for name in self.columns})
                size += 500 + len(row.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def packed_record(row: dict) -> bytes:
    """A compressed record: a response, or a revisit without its payload if ``refers_to`` is given."""
    payload, earlier = row["payload"] or b"", row["refers_to"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if earlier else payload
    headers = {"WARC-Type": "revisit" if earlier else "response", "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
               "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"], "WARC-Refers-To": earlier,
               "WARC-Profile": SAME_PAYLOAD if earlier else None, "Content-Type": "application/http; msgtype=response",
               "Content-Length": len(block)}
    lines = [f"{name}: {re.sub(r'[\r\n]+', '%0A', str(value))}" for name, value in headers.items() if value is not None]
    data = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + BREAK
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    total = 24 + len(body) + 8
    skip = struct.pack("<II", total, len(data)) if max(total, len(data)) < 1 << 32 else bytes(8)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl\x08\x00" + skip + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class WarcWriter(ds.DataSourceArrowWriter):
    """Each task writes archives of its own under hidden names; they get their names when all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ds.WriterCommitMessage:
        store, path = _store(self.path)
        store.create_dir(path)
        names, file = [], None
        for batch in iterator:
            for at in range(len(batch)):
                if file is None or file.tell() > ARCHIVE_BYTES:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{path}/.{names[-1]}", compression=None)
                file.write(packed_record({name: batch.column(name)[at].as_py() for name in batch.schema.names}))
        if file:
            file.close()
        message = ds.WriterCommitMessage()
        message.names = names
        return message

    def commit(self, messages: list) -> None:
        store, path = _store(self.path)
        store.create_dir(path)
        for name in [n for m in messages if m for n in m.names]:
            store.move(f"{path}/.{name}", f"{path}/{name}")


class WarcDataSource(ds.DataSource):
    """``spark.read.format("warc").load(folder)``; give a schema with fewer columns to skip payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder: use mode('append')")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let Spark push filters down to it."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def payload_digest(payload: Column | str) -> Column:
    """The SHA-1 of a payload in base 32, as WARC headers have it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, path: str,
                  date: dt.datetime | None = None) -> None:
    """Add one record per page to the archives in ``path``.

    Of pages with equal payloads the one with the smallest id is a response and the others are
    revisits that refer to it. The record id is ``<urn:page:ID>``. A null payload is empty. Pages
    with a null id are responses without a record id and are never referred to; rows that repeat
    the smallest id of their payload are responses too. ``date`` (UTC) is now if not given.
    """
    spark = pages.sparkSession
    register_warc(spark)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).cast("string").alias("target_uri"),
                        payload.alias("payload")).withColumn("digest", payload_digest("payload"))
    root = work_area(spark, "archive")
    rows.select("id", "digest", F.xxhash64("payload").alias("check")).where("id is not null").write.parquet(f"{root}/payloads")
    seen = spark.read.parquet(f"{root}/payloads")
    seen.groupBy("digest", "check").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").write.parquet(f"{root}/equal")
    repeats = (join_groups(seen, spark.read.parquet(f"{root}/equal"), ["digest", "check"]).where("id > first")
               .select("id", "digest", "first").distinct())
    urn = lambda name: F.concat(F.lit("<urn:page:"), name, F.lit(">"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.join(repeats, ["id", "digest"], "left")
     .select(urn(F.col("id")).alias("record_id"), "target_uri", F.lit(stamp).alias("date"), urn(F.col("first")).alias("refers_to"),
             F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), "payload")
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives in ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are those of the payload read back; a revisit has them in its headers.
    """
    register_warc(spark)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    own = payload_digest("payload")
    return spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(own, F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
