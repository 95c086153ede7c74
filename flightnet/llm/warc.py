"""Web archives: writing pages as WARC records and reading them back.

Pages become records through column expressions and Spark's text writer, whose line
separator is the end of a record. Reading is a Python data source: whole files are
planned into partitions of similar size, conditions on header columns are pushed
down, and of records that fail them nothing but the headers is looked at.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNull

from flightnet.session import stored

END = "\r\n\r\n"
PARTITION_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Column, and the header it is read from.
HEADERS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "date": b"warc-date",
    "payload_digest": b"warc-payload-digest",
    "refers_to": b"warc-refers-to",
}


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base 32, as payload digests are written."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def records(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """One WARC record a page, in a column ``value`` without the end of the record.

    Of pages with equal payloads of at least ``least`` bytes the one with the smallest
    id is a response; the others are revisits that refer to it and hold no payload.
    A null payload counts as empty, and a page without id or url lacks that header's value.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    known = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    # Only payloads that occur more than once need to find their first page. They are written
    # out before the join: a payload that very many pages share can then be split over tasks.
    firsts = stored(
        known.where(F.octet_length("payload") >= least)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisits = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    # Line ends and other controls in an address would break the header apart.
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisits"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri("id"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), address,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("revisits"), F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), uri("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit(END),
    )
    return (
        known.join(firsts, "digest", "left")
        .withColumn("revisits", F.coalesce(revisits, F.lit(False)))
        .withColumn("block", block)
        .select(F.concat(head, F.col("block")).alias("value"))
    )


def write(records: DataFrame, folder: str) -> None:
    """Writes records to compressed archives in a new ``folder``; a retried task leaves no half file."""
    records.write.option("lineSep", END).option("compression", "gzip").text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path)) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


@dataclass
class Files(InputPartition):
    paths: list[str]


def parse(stream: BinaryIO, wanted: dict[str, set], with_payload: bool) -> Iterator[tuple]:
    """Header columns, length and payload of each record whose headers are ``wanted``."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            headers[name.strip().lower()] = value.strip()
        left = int(headers.get(b"content-length", 0))
        row = [headers[h].decode() if headers.get(h) else None for h in HEADERS.values()]
        if any(row[list(HEADERS).index(column)] not in values for column, values in wanted.items()):
            stream.seek(left, io.SEEK_CUR)
            continue
        size = left
        if headers.get(b"content-type", b"").startswith(b"application/http"):
            while left and (line := stream.readline()):
                left -= len(line)
                if not line.strip():
                    break
                if line.lower().startswith(b"content-length:"):
                    size = int(line.partition(b":")[2])
        payload = None
        if with_payload and row[1] != "revisit":
            payload, left = stream.read(left), 0
        stream.seek(left, io.SEEK_CUR)
        yield (*row, size, payload)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADERS and isinstance(f, EqualTo | In | IsNull):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else {None}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        system, root = _open(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        out: list[Files] = []
        room = 0
        for info in sorted((f for f in found if f.is_file and not f.base_name.startswith(("_", "."))), key=lambda f: f.path):
            if info.size > room:
                out.append(Files([]))
                room = PARTITION_BYTES
            out[-1].paths.append(info.path)
            room -= info.size
        return out

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        for path in partition.paths:
            with system.open_input_stream(path, compression="detect") as stream:
                for row in parse(Forward(stream), self.wanted, self.with_payload):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()


class Forward:
    """Lines, reads and forward seeks on a stream that can't seek."""

    def __init__(self, stream: pa.NativeFile):
        self.lines = io.BufferedReader(stream, 1 << 20)
        self.readline, self.read = self.lines.readline, self.lines.read

    def seek(self, n: int, _whence: int) -> None:
        while n and (skipped := len(self.lines.read(min(n, 1 << 20)))):
            n -= skipped


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", payload_length bigint, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``.

    ``payload_length`` is that of the full payload; a revisit's ``payload`` is null.
    Turns on the session's filter pushdown for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
