"""Web archives: a Spark data source that writes and reads WARC 1.1 files.

``spark.read.format("warc")`` plans one partition per file. Filters on header columns are pushed
down: a record's headers are parsed first, and the block of a record that fails them is passed
over without being decoded. With the option ``payload`` set to ``false`` all blocks are.

A write lists its files in a manifest when all tasks are done, and a read takes the files of the
manifests, so what a failed or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
MANIFEST = "_manifest-"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STEP = 1 << 16


def _header(name: str, value: str | None) -> str:
    """One header line; characters that would end it are percent-encoded, and null has none."""
    if value is None:
        return ""
    safe = re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)
    return f"{name}: {safe}\r\n"


def format_record(row, date: str) -> bytes:
    """A response or revisit record; a revisit has the HTTP headers of its payload only."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row.payload_bytes}\r\n\r\n"
    ).encode()
    revisit = row.record_type == "revisit"
    block = http if revisit else http + bytes(row.payload or b"")
    digest = base64.b32encode(bytes.fromhex(row.payload_digest)).decode()
    headers = (
        "WARC/1.1\r\n"
        + _header("WARC-Type", row.record_type)
        + _header("WARC-Record-ID", f"<{row.record_id}>")
        + _header("WARC-Date", date)
        + _header("WARC-Target-URI", row.target_uri)
        + _header("WARC-Payload-Digest", f"sha1:{digest}")
        + _header("WARC-Profile", SAME_PAYLOAD if revisit else None)
        + _header("WARC-Refers-To", f"<{row.refers_to}>" if row.refers_to else None)
        + _header("Content-Type", "application/http; msgtype=response")
        + _header("Content-Length", str(len(block)))
    )
    return headers.encode() + b"\r\n" + block + b"\r\n\r\n"


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Header lines up to the empty one, by lower-case name; None at the end of the file."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _columns(headers: dict[str, str]) -> dict[str, str | None]:
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    refers_to = headers.get("warc-refers-to")
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": refers_to.strip("<>") if refers_to else None,
        "payload_digest": base64.b32decode(digest).hex() if len(digest) == 32 else digest or None,
    }


def _skip(stream: BinaryIO, size: int) -> None:
    while size > 0 and (got := len(stream.read(min(size, _STEP)))):
        size -= got


def read_records(stream: BinaryIO, wanted: dict[str, set], payload: bool) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for the records whose header columns hold one of the wanted values."""
    while (headers := _read_headers(stream)) is not None:
        left = int(headers.get("content-length", 0))
        columns = _columns(headers)
        if any(columns[name] not in values for name, values in wanted.items()):
            _skip(stream, left)
            continue
        size = body = None
        if headers.get("content-type", "").startswith("application/http"):
            start = stream.tell()
            http = _read_headers(stream) or {}
            left -= stream.tell() - start
            size = int(http["content-length"]) if "content-length" in http else left
        if payload and columns["record_type"] != "revisit":
            body = stream.read(left)
        else:
            _skip(stream, left)
        yield (*columns.values(), left if size is None else size, body)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path is in, and the path there; Hadoop's names for S3 are known too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and IN on header columns; Spark applies all others."""
        for each in filters:
            column = each.attribute[0] if isinstance(each, (EqualTo, In)) else None
            if column not in HEADER_COLUMNS:
                yield each
                continue
            values = set(each.value if isinstance(each, In) else [each.value])
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[ArchiveFile]:
        """The files that manifests list, or else every archive in the folder."""
        store, folder = _opened(self.path)
        found = [f.path for f in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)) if f.is_file]
        manifests = [p for p in found if posixpath.basename(p).startswith(MANIFEST)]
        if not manifests:
            return [ArchiveFile(p) for p in sorted(found) if re.search(r"\.warc(\.gz)?$", p)]
        names = [n for m in manifests for n in json.loads(store.open_input_stream(m).read())]
        return [ArchiveFile(posixpath.join(folder, name)) for name in sorted(names)]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # what Spark asks for when there is no file
            return
        store, _ = _opened(self.path)
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            yield from read_records(stream, self.wanted, self.payload)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator) -> WrittenFile:
        """One archive per task, each record compressed by itself as the format asks."""
        first = next(iterator, None)
        if first is None:
            return WrittenFile(None)
        store, folder = _opened(self.path)
        store.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(posixpath.join(folder, name), compression=None) as out:
            out.write(gzip.compress(format_record(first, self.date)))
            for row in iterator:
                out.write(gzip.compress(format_record(row, self.date)))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = _opened(self.path)
        store.create_dir(folder)
        names = [m.name for m in messages if m and m.name]
        with store.open_output_stream(posixpath.join(folder, f"{MANIFEST}{uuid.uuid4().hex}")) as out:
            out.write(json.dumps(names).encode())


class WarcSource(DataSource):
    """Format ``warc``: ``path`` is a folder in any store that pyarrow can open."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session, with filters pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def as_records(
    pages: DataFrame, key: str, uri: str, body: Column, prefix: str, least_bytes: int = 1000
) -> DataFrame:
    """Archive records of ``pages``, storing equal payloads of ``least_bytes`` or more once.

    Of pages with one such payload, that with the largest key is the response and the others
    revisit it. ``prefix`` and the key make the record id. A null body is empty.
    """
    payload = F.coalesce(body.cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(key).alias("key"), F.col(uri).alias("target_uri"), payload.alias("payload")
    ).withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    kept = (
        records.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("key").alias("kept"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    revisit = F.coalesce(F.col("key") < F.col("kept"), F.col("kept").isNotNull())
    return records.join(kept, "payload_digest", "left").select(
        F.concat(F.lit(prefix), F.coalesce(F.col("key").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, F.concat(F.lit(prefix), F.col("kept").cast("string"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
