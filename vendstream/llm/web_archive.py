"""Web archives packed in ZIP files, written and read by Spark tasks.

A package holds a WARC file and its index as stored members. Each record is
compressed on its own, so it can be read by its byte range. The reader finds the members from
the central directory, ZIP64 included, and unpacks nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.llm.tables import stored

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
# A package is closed once its records hold this many bytes.
PACKAGE_BYTES = 256 << 20
# Neighbouring records are fetched together up to this many bytes.
READ_BYTES = 8 << 20
RECORD_DATE = "2024-01-01T00:00:00Z"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it."""
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool) -> bytes:
    """One record. A revisit names the response with the same payload and
    carries its digest and size, not the payload."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body += b"Content-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": RECORD_DATE,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload),
            "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = json.dumps(url)[1:-1]
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{'' if first_id is None else first_id}>"
    else:
        body += payload
    head["Content-Length"] = len(body)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(record: bytes) -> tuple:
    """A record's row of RECORDS; a damaged payload raises an error."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(payload) != size or payload_digest(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return (number("WARC-Record-ID"), None if url is None else json.loads(f'"{url}"'), fields["WARC-Type"],
            number("WARC-Refers-To"), payload, size, digest)


class _Package:
    """One package being written; each attempt of a task writes its own file."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.zip"
        store, path = filesystem(self.uri)
        store.create_dir(path.rpartition("/")[0])
        self.out = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA_MEMBER, "w", force_zip64=True)
        self.bytes, self.index = 0, []

    def add(self, record: bytes) -> None:
        self.data.write(record)
        self.index.append(f'{{"offset": {self.bytes}, "length": {len(record)}}}\n')
        self.bytes += len(record)

    def close(self) -> tuple[str, int]:
        self.data.close()
        with self.zip.open(INDEX_MEMBER, "w", force_zip64=True) as index:
            index.writelines(line.encode() for line in self.index)
        self.zip.close()
        self.out.close()
        return self.uri, len(self.index)


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return
    the finished packages: ``package`` and ``records``.

    Of pages with equal payloads the smallest page_id is the response; the
    others revisit it. A null html is an empty payload. Rows repeated with
    the same page_id are each written, as what that page is. Only packages in
    the returned table count: a failed attempt may leave files beside them."""
    addressed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    same = addressed.groupBy(F.sha2("payload", 256).alias("same"), "page_id").agg(F.count("*"))
    first = same.groupBy("same").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    revisits = (same.join(first, "same").filter(~F.col("page_id").eqNullSafe(F.col("first_id")))
                .select(F.col("page_id").alias("again"), F.col("same"), "first_id"))
    rows = addressed.join(
        revisits, F.col("page_id").eqNullSafe(F.col("again")) & (F.sha2("payload", 256) == F.col("same")), "left"
    ).select("page_id", "url", "payload", "first_id", F.col("same").isNotNull().alias("revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, package = [], None
        for batch in batches:
            for page_id, url, payload, first_id, revisit in zip(*(batch[c] for c in batch.columns)):
                package = package or _Package(folder)
                whole = lambda x: None if pd.isna(x) else int(x)
                package.add(warc_record(whole(page_id), url, bytes(payload), whole(first_id), revisit))
                if package.bytes >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pd.DataFrame(done, columns=["package", "records"])

    as_text = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first_id")})
    return stored(as_text.mapInPandas(write, "package string, records long"), "packages")


def members(source, size: int) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member of a ZIP file lie: offset and
    length by name, from the central directory alone."""
    def at(offset: int, length: int) -> bytes:
        source.seek(offset)
        return source.read(length)

    tail_at = max(0, size - 65557)
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        wide_at = struct.unpack("<Q", at(tail_at + end - 12, 8))[0]
        length, start = struct.unpack("<QQ", at(wide_at + 40, 16))
    directory, found, p = at(start, length), {}, 0
    while p < len(directory):
        (method, packed, full, names, extra, comment, offset) = struct.unpack(
            "<10xH8xIIHHH8xI", directory[p:p + 46])
        name = directory[p + 46:p + 46 + names].decode()
        more, wide = directory[p + 46 + names:p + 46 + names + extra], b""
        while len(more) >= 4:
            kind, n = struct.unpack("<HH", more[:4])
            wide = more[4:4 + n] if kind == 1 else wide
            more = more[4 + n:]
        # ZIP64 values stand in this order, each only where the short field is full.
        fields = {"full": full, "packed": packed, "offset": offset}
        for field, value in fields.items():
            if value == 0xFFFFFFFF:
                fields[field], wide = struct.unpack("<Q", wide[:8])[0], wide[8:]
        if method == 0:
            own = struct.unpack("<HH", at(fields["offset"] + 26, 4))
            found[name] = (fields["offset"] + 30 + sum(own), fields["packed"])
        p += 46 + names + extra + comment
    return found


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the listed packages (column ``package``) as RECORDS.

    One pass reads directories and indexes and cuts each archive into byte
    ranges of whole records; the ranges are dealt out evenly and read
    on their own. ``payload`` is null for revisits. An empty list gives no rows."""
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["package"]:
                store, path = filesystem(uri)
                with store.open_input_file(path) as source:
                    found = members(source, source.size())
                    base, (at, length) = found[DATA_MEMBER][0], found[INDEX_MEMBER]
                    source.seek(at)
                    index = [json.loads(line) for line in source.read(length).splitlines()]
                rows, lengths = [], []
                for n, entry in enumerate(index):
                    lengths.append(entry["length"])
                    if sum(lengths) >= READ_BYTES or len(lengths) == 4096 or n == len(index) - 1:
                        rows.append((uri, base + entry["offset"] + entry["length"] - sum(lengths), lengths))
                        lengths = []
                yield pd.DataFrame(rows, columns=["package", "at", "lengths"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, at, lengths in zip(batch["package"], batch["at"], batch["lengths"]):
                store, path = filesystem(uri)
                with store.open_input_file(path) as source:
                    source.seek(at)
                    rows = [parse_record(source.read(int(n))) for n in lengths]
                table = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    listed = packages.select("package").repartition(packages.sparkSession.sparkContext.defaultParallelism)
    cut = listed.mapInPandas(ranges, "package string, at long, lengths array<long>")
    return cut.repartition(packages.sparkSession.sparkContext.defaultParallelism * 4).mapInPandas(read, RECORDS)
