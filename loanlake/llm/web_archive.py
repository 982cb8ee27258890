"""Web archives: one gzip member per WARC record, written and read in sequence."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import new_folder, read_table

#: Compressed size at which a task begins its next archive file.
ARCHIVE_BYTES = 256_000_000
READ_BYTES = 1 << 20
EMPTY = b""


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_of(page_id: int | None, url: str | None, payload: bytes | None, refers_to: int | None,
              size: int, digest: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or EMPTY)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
            ("WARC-Target-URI", " ".join((url or "").split())),
            ("WARC-Page-ID", "" if page_id is None else page_id),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{digest_of(block)}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        head.insert(1, ("WARC-Refers-To-Page-ID", refers_to))
        head.insert(1, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def members(file) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as the file is read."""
    unpacker, parts, data = zlib.decompressobj(31), [], file.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or file.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends inside a record")


@dataclass
class Record:
    headers: dict[str, str]
    http: bytes
    payload: bytes


def read_record(member: bytes) -> Record:
    """Split a record by its content length and verify its digests."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    block = rest[:length]
    if not version.startswith("WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record does not have the length it states")
    http, _, payload = block.partition(b"\r\n\r\n")
    expected = [("WARC-Block-Digest", block)]
    if headers["WARC-Type"] == "response":
        expected.append(("WARC-Payload-Digest", payload))
    for name, content in expected:
        if headers[name] != f"sha1:{digest_of(content)}":
            raise ValueError(f"{name} does not match in {headers['WARC-Record-ID']}")
    return Record(headers, http, payload)


def _file_system(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) and return the table of archive files.

    Of rows with equal payloads of at least `min_bytes`, that with the smallest
    page_id is a response and the others refer to it; repeated rows with that
    same id are responses too.  A null html is an empty payload, and a null
    page_id refers to the smallest known id if there is one.  Files of a task
    that failed are left unlisted, so each row is in exactly one listed file.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("content", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    first = rows.where(F.col("size") >= min_bytes).groupBy("content").agg(F.min("page_id").alias("first_id"))
    linked = rows.join(first, "content", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
    records = linked.select(
        F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"), "size")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        file, name, count = None, "", 0
        for batch in batches:
            for page_id, url, payload, refers_to, size in batch.itertuples(index=False):
                if file is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = system.open_output_stream(f"{base}/{name}", compression=None)
                kept = payload if pd.isna(refers_to) else None
                file.write(record_of(None if pd.isna(page_id) else page_id, url if isinstance(url, str) else "", kept,
                                     None if pd.isna(refers_to) else refers_to, size, digest_of(payload)))
                count += 1
                if file.tell() >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "n_records": [count]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "n_records": [count]})

    listing = f"{folder}/archives.parquet"
    records.mapInPandas(write, "archive string, n_records long").write.parquet(listing)
    return pages.sparkSession.read.schema("archive string, n_records long").parquet(listing)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the listed archive files, each file read by one task from start to end."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                system, name = _file_system(path)
                with system.open_input_stream(name, compression=None) as file:
                    rows, held = [], 0
                    for record in map(read_record, members(file)):
                        h = record.headers
                        size = int(record.http.rpartition(b"Content-Length: ")[2])
                        rows.append((h["WARC-Page-ID"] or None, h["WARC-Target-URI"], h["WARC-Type"], size,
                                     h["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     h.get("WARC-Refers-To-Page-ID"), record.payload if with_payload else None))
                        held += len(record.payload) if with_payload else 0
                        if len(rows) == 5000 or held > 32_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive").repartition(max(parallelism, archives.count())).mapInPandas(
        read, "page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, "archives"))
    records = read_archives(archives, with_payload=False)
    return records.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long"))
