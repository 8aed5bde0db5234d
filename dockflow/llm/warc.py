"""WARC web archives as a Spark data source.

Call ``register`` once per session and use the format ``warc``::

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Each record is a gzip member of its own, as the standard asks. Its gzip header
carries the member's length in the ``sl`` field, so a reader can step over it.
Reading parses the WARC header of a record first; equality filters on the type
and the other header columns are decided there, and the payload of a record
that they reject is not decompressed. Archives of other writers, plain or
compressed, are read too; without an ``sl`` field their members are
decompressed to find the next one.

Columns: ``record_id``, ``record_type`` ("response", "revisit", ...), ``uri``,
``refers_to`` (record id, for revisits), ``payload_digest`` (hex SHA-1),
``payload_bytes`` (both of the full payload, also for revisits) and
``payload`` (null where the record has none). A null payload is written as an
empty one; a null text column leaves its header line out. Archives of other
writers may lack a digest or a length, which are null then.
"""

from __future__ import annotations

import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, InputPartition, WriterCommitMessage)

from dockflow.llm import files
from dockflow.llm.batches import to_batch

SCHEMA = ("record_id string, record_type string, uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
PAYLOAD_LENGTH = "Payload-Length"
# What a revisit record has in common with the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# gzip magic, deflate, flag "extra field", no time, fastest, unknown system,
# extra length 12, field "sl" of 8 bytes: member length and content length.
_GZIP = "<2sBBIBBH2sHII"
_GZIP_BYTES = struct.calcsize(_GZIP)


def _member(content: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush() + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)
    return struct.pack(_GZIP, b"\x1f\x8b", 8, 4, 0, 4, 255, 12, b"sl", 8, _GZIP_BYTES + len(body), len(content)) + body


def format_record(row: dict) -> bytes:
    """One record as text: WARC header, then the HTTP response if it has one."""
    value = dict(row)
    value["payload_digest"] = row["payload_digest"] and f"sha1:{row['payload_digest']}"
    for name in ("record_id", "refers_to"):
        value[name] = row[name] and f"<{row[name]}>"
    block = _HTTP + (b"" if row["record_type"] == "revisit" else row["payload"] or b"")
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response"]
    lines += [f"{HEADERS[c]}: {re.sub(r'[\r\n]+', ' ', value[c])}" for c in HEADERS if value[c] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    if row["payload_bytes"] is not None:
        lines.append(f"{PAYLOAD_LENGTH}: {row['payload_bytes']}")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_header(head: bytes) -> dict:
    """The header columns of a record, and ``content_length``."""
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    row = {c: fields.get(name.lower()) for c, name in HEADERS.items()}
    for name in ("record_id", "refers_to"):
        row[name] = row[name] and row[name].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
    row["payload_bytes"] = int(fields[PAYLOAD_LENGTH.lower()]) if PAYLOAD_LENGTH.lower() in fields else None
    row["content_length"] = int(fields.get("content-length", 0))
    return row


def _payload(row: dict, block: bytes) -> bytes | None:
    if row["record_type"] == "revisit":
        return None
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


def _accepts(row: dict, wanted: dict) -> bool:
    return all(row[c] == value for c, value in wanted.items())


def _read_members(stream, wanted: dict) -> Iterator[dict]:
    """Records of an archive whose members tell their length."""
    while start := stream.read(_GZIP_BYTES):
        length = struct.unpack(_GZIP, start)[9]
        unpack = zlib.decompressobj(-15)
        rest = stream.read(length - _GZIP_BYTES)
        content = unpack.decompress(rest, 2048)
        while b"\r\n\r\n" not in content and not unpack.eof:
            content += unpack.decompress(unpack.unconsumed_tail, 2048)
        head, _, block = content.partition(b"\r\n\r\n")
        row = parse_header(head)
        if _accepts(row, wanted):
            block += unpack.decompress(unpack.unconsumed_tail)
            yield row | {"payload": _payload(row, block[:row["content_length"]])}


def _read_plain(stream, wanted: dict) -> Iterator[dict]:
    """Records of a plain archive, or of a decompressed one."""
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        lines = [line]
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        row = parse_header(b"".join(lines).replace(b"\r\n", b"\n").replace(b"\n", b"\r\n"))
        if _accepts(row, wanted):
            yield row | {"payload": _payload(row, stream.read(row["content_length"]))}
        else:
            stream.seek(row["content_length"], io.SEEK_CUR)


def read_archive(uri: str, wanted: dict | None = None) -> Iterator[dict]:
    """Records of one archive whose header columns equal ``wanted``."""
    import gzip

    system, path = files.locate(uri)
    with system.open_input_file(path) as stream:
        start = stream.read(_GZIP_BYTES)
        stream.seek(0)
        if start[:2] != b"\x1f\x8b":
            yield from _read_plain(io.BufferedReader(stream), wanted or {})
        elif start[12:14] == b"sl":
            yield from _read_members(io.BufferedReader(stream, 1 << 20), wanted or {})
        else:
            yield from _read_plain(gzip.GzipFile(fileobj=stream), wanted or {})


@dataclass
class ArchiveFiles(InputPartition):
    uris: list[str]


class WarcReader(DataSourceReader):
    """Plans one partition per ``splitBytes`` of archives (default 64 MB)."""

    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.split_bytes = int(options.get("splitBytes", 64 << 20))
        self.wanted: dict = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in HEADERS \
                    and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, folder = files.locate(self.path)
        found = system.get_file_info(fs.FileSelector(folder))
        listed = [json.loads(system.open_input_stream(x.path).read()) for x in found if x.base_name.startswith("_commit-")]
        names = {name for names in listed for name in names}
        parts, size = [], self.split_bytes
        for x in sorted(found, key=lambda x: x.base_name):
            if x.base_name in names or not listed and re.search(r"\.warc(\.gz)?$", x.base_name):
                if size >= self.split_bytes:
                    parts.append(ArchiveFiles([]))
                    size = 0
                parts[-1].uris.append(f"{self.path}/{x.base_name}")
                size += x.size
        return parts or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        rows, size = [], 0
        for uri in partition.uris:
            for row in read_archive(uri, self.wanted):
                rows.append(tuple(row[c] for c in columns))
                size += len(row["payload"] or b"") + 500
                if size >= BATCH_BYTES:
                    yield to_batch(rows, SCHEMA)
                    rows, size = [], 0
        if rows:
            yield to_batch(rows, SCHEMA)


@dataclass
class Written(WriterCommitMessage):
    uri: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task attempt writes a file of its own; the commit lists the files
    that count, and readers follow those lists."""

    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        uri, out = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    uri, out = files.create(self.path, "part", ".warc.gz")
                out.write(_member(format_record(row)))
        if out is not None:
            out.close()
        return Written(uri)

    def commit(self, messages: list[Written | None]) -> None:
        names = [m.uri.rpartition("/")[2] for m in messages if m and m.uri]
        system, folder = files.locate(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_commit-{uuid.uuid4().hex}") as out:
            out.write(json.dumps(names).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder: use mode append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
