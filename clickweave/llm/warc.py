"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
each record a gzip member of its own, and ``indexes/index.cdxj``, which gives
the place of every record. A reader needs the package's tail and its index to
fetch any record by a range read; nothing is unpacked.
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
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from clickweave.session import cut_lineage, new_work_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Bytes of records that one task row reads at a time.
READ_BYTES = 8 << 20
_URL_CHARS = "".join(chr(c) for c in range(33, 127))


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record, gzip-compressed. A revisit keeps the HTTP header alone,
    whose Content-Length tells the size of the payload it stands for."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + (row["payload"] or "").encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if row["url"]:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe=_URL_CHARS)}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> dict:
    """page_id, url, record_type, payload_bytes, payload_digest, refers_to and
    payload (null for a revisit) of a record; a damaged payload raises ValueError."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(v for k, _, v in (line.partition(": ") for line in http.decode().split("\r\n")) if k == "Content-Length"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda urn: int(text) if (text := urn[len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": size, "payload_digest": digest,
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


def zip_directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member begins and its size, by name.

    Reads the end record, the ZIP64 one if a number does not fit into it, the
    central directory, and each member's own header for the length of its name.
    """
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        locator = file.read_at(20, size - len(tail) + end - 20)
        large = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        entries, length, start = struct.unpack("<3Q", large[32:56])
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(entries):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the numbers that did not fit, in this order
                large = list(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = large.pop(0) if full == 0xFFFFFFFF else full
                packed = large.pop(0) if packed == 0xFFFFFFFF else packed
                offset = large.pop(0) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        at += 46 + name_size + extra_size + comment_size
        if method == 0:
            own = file.read_at(30, offset)
            found[name] = (offset + 30 + sum(struct.unpack("<HH", own[26:30])), full)
    return found


def write_archives(pages: DataFrame, folder: str | None = None, least_revisit: int = 1000) -> DataFrame:
    """Writes a record per row of page_id, url and html; returns the packages' paths.

    Payloads are the html in UTF-8, empty for null. Of equal payloads of at
    least least_revisit bytes the one with the largest page_id is written in
    full, the others refer to it. One package is written per task, to ``folder``
    or a new one in the shared folder; a repeated task writes another package,
    and only those returned count.
    """
    folder = folder or new_work_path(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("payload_bytes"),
                         F.sha1(F.encode(payload, "UTF-8")).alias("payload_digest"))
    full = (sized.where(F.col("payload_bytes") >= least_revisit).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("full_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = sized.join(full, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("full_id") != F.col("page_id"), F.col("full_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, name = fs.FileSystem.from_uri(path)
        index, at, package = [], 0, None
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                for row in batch.slice(i, 256).to_pylist():
                    if package is None:
                        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                        stream = system.open_output_stream(name)
                        package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                        data = package.open(DATA, "w", force_zip64=True)
                    record = record_bytes(row, date)
                    data.write(record)
                    key = quote(row["url"] or "-", safe=_URL_CHARS)
                    index.append(f"{key} {date[:19].translate({45: None, 58: None, 84: None})} "
                                 + json.dumps({"digest": row["payload_digest"], "offset": at, "length": len(record)}))
                    at += len(record)
        if package is not None:
            data.close()
            package.writestr(INDEX, "\n".join(sorted(index)))
            package.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return cut_lineage(rows.select(columns).mapInArrow(write, "path string"), "archive-paths")


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages at ``path``, with their payload if asked for.

    One task row reads up to READ_BYTES of neighbouring records, so a large
    package is spread over the cluster.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                members = zip_directory(file)
                data, (start, size) = members[DATA][0], members[INDEX]
                lines = file.read_at(size, start).decode().splitlines()
            places = sorted((r["offset"], r["length"]) for r in (json.loads(x.split(" ", 2)[2]) for x in lines))
            groups: list[list[tuple[int, int]]] = []
            for offset, length in places:
                if not groups or offset + length - groups[-1][0][0] > READ_BYTES:
                    groups.append([])
                groups[-1].append((offset, length))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(groups)), pa.array([data + g[0][0] for g in groups]),
                 pa.array([[length for _, length in g] for g in groups], pa.list_(pa.int64()))], names=["path", "offset", "lengths"])

    columns = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, name = fs.FileSystem.from_uri(row["path"])
            with system.open_input_file(name) as file:
                data, at, records = file.read_at(sum(row["lengths"]), row["offset"]), 0, []
            for length in row["lengths"]:
                records.append(parse_record(data[at:at + length]))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema)

    tasks = packages.sparkSession.sparkContext.defaultParallelism
    places = packages.mapInArrow(locate, "path string, offset bigint, lengths array<bigint>")
    return places.repartition(max(tasks, packages.rdd.getNumPartitions()), "path", "offset").mapInArrow(
        read, columns + ", payload binary" * with_payload)
