"""Web archives (WARC): writing pages with revisit records, and a splittable reader.

Every record is a gzip member of its own, so an archive can be read from any member
on. Readers share a file by byte ranges: a task looks for the signature of gzip in
its range, takes a place for a record only if the text that it unpacks to begins
with a WARC header, and reads all records that start inside the range, the last of
them beyond its end.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.llm.tables import saved
from batchloom.sources.ranges import RANGE_BYTES, byte_ranges, file_system

GZIP_SIGNATURE = b"\x1f\x8b\x08"
BLOCK_BYTES = 1 << 16
#: Compressed bytes that show whether a place holds a record.
PROBE_BYTES = 1 << 12
#: Unpacked bytes that a task hands over at once.
BATCH_BYTES = 8 << 20


def record(kind: str, record_id: str, uri: str | None, date: str, digest: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One gzip member: a ``response`` with its payload, or a ``revisit`` with HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # White space and control characters would end the header.
        "WARC-Target-URI": quote(uri or record_id, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if kind == "revisit":
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 100) -> DataFrame:
    """Every row of ``pages`` with ``digest`` and ``refers_to``, in place of any columns so named.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the smallest id is
    the original; ``refers_to`` names it in the others and is null elsewhere. A null
    payload counts as empty. Rows repeated under one id are all originals or all
    copies; a row without an id is a copy if any row with an id has its payload.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    marked = pages.drop("digest", "refers_to").withColumn("digest", F.sha2(payload, 256))
    long_enough = marked.where(F.octet_length(payload) >= min_bytes).select(F.col(id_col).alias("id"), "digest")
    known = saved(long_enough.distinct(), "payload-digests")
    originals = known.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("ids")).where("ids > 1 and refers_to is not null")
    copies = known.join(originals.drop("ids"), "digest").where("not id <=> refers_to")
    copies = saved(copies, "revisits").withColumnRenamed("digest", "copied")
    # Ids tell the rows apart, so a payload found very often doesn't meet in one task.
    same = marked[id_col].eqNullSafe(copies["id"]) & (marked["digest"] == copies["copied"])
    return marked.join(copies.hint("merge"), same, "left").drop("id", "copied")


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z", min_bytes: int = 100
) -> int:
    """Write every row of ``pages`` as a record into ``<folder>/*.warc.gz``; returns the number of records.

    Payloads found before become revisit records, see :func:`with_revisits`. Record
    ids are ``urn:page:<id>``. Each task writes one file under a hidden name and
    renames it when it is whole, so a repeated task replaces its own file only.
    """
    rows = with_revisits(pages.select(*{id_col, uri_col, payload_col}), id_col, payload_col, min_bytes).select(
        F.spark_partition_id().alias("part"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("id"),
        F.col(uri_col).cast("string").alias("uri"),
        F.concat(F.lit("urn:page:"), F.col("refers_to").cast("string")).alias("refers_to"),
        "digest",
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    )

    system, target = file_system(folder)
    system.create_dir(target, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, target = file_system(folder)
        hidden, records, file, part = f"{target}/.{uuid.uuid4().hex}", 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    file, part = system.open_output_stream(hidden), row["part"]
                kind = "revisit" if row["refers_to"] else "response"
                file.write(record(kind, row["id"], row["uri"], date, row["digest"], row["payload"], row["refers_to"]))
                records += 1
        if file is not None:
            file.close()
            system.move(hidden, f"{target}/part-{part:06d}.warc.gz")
        yield pa.RecordBatch.from_pydict({"records": pa.array([records], pa.int64())})

    return rows.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _is_record(start: bytes) -> bool:
    """Whether a gzip member begins here that holds a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(start, 5) == b"WARC/"
    except zlib.error:
        return False


def read_members(file: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """``(offset, unpacked bytes)`` of every record that starts from ``start`` on and before ``end``."""
    file.seek(start)
    data, at = b"", start
    while at < end:
        while len(data) < PROBE_BYTES and (more := file.read(BLOCK_BYTES)):
            data += more
        if not data:
            return
        place = data.find(GZIP_SIGNATURE)
        if place or not _is_record(data[:PROBE_BYTES]):
            # To the next signature, or to the last bytes if they may be the beginning of one.
            skipped = place if place > 0 else 1 if place == 0 else max(1, len(data) - 2)
            at, data = at + skipped, data[skipped:]
            continue
        member, read = zlib.decompressobj(31), len(data)
        unpacked = [member.decompress(data)]
        while not member.eof:
            if not (more := file.read(BLOCK_BYTES)):
                raise EOFError(f"the record at byte {at} has no end")
            read += len(more)
            unpacked.append(member.decompress(more))
        yield at, b"".join(unpacked)
        data = member.unused_data
        at += read - len(data)


def parse(member: bytes) -> dict:
    """The parts of a record: named WARC headers, HTTP headers and payload."""
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[: int(headers.get("content-length", 0))]
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(http_head)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id", "").strip("<>"),
        "uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest"),
        "http_length": int(http["content-length"]) if http.get("content-length", "").isdigit() else None,
        "payload": payload,
    }


def _headers(head: bytes) -> dict[str, str]:
    """Headers by lower-case name, without the first line."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for every record of the gzipped archives under ``path``.

    Columns: ``path``, ``offset`` (the byte at which the record begins),
    ``record_type``, ``record_id``, ``uri``, ``refers_to``, ``payload_digest`` (as
    written), ``http_length`` (the length that the HTTP headers state) and ``payload``,
    which is empty for a revisit. Bytes between records are skipped, and a record cut off
    at the end of a file is an error. An archive that a payload holds uncompressed can't
    be told from the archive around it; text has no such bytes.
    """
    fields = {
        "path": pa.string(), "offset": pa.int64(), "record_type": pa.string(), "record_id": pa.string(), "uri": pa.string(),
        "refers_to": pa.string(), "payload_digest": pa.string(), "http_length": pa.int64(), "payload": pa.binary(),
    }
    schema = pa.schema(list(fields.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, name = file_system(row["path"])
            with system.open_input_file(name) as file:
                rows, size = [], 0
                for offset, member in read_members(file, row["start"], min(row["start"] + range_bytes, row["size"])):
                    rows.append({"path": row["path"], "offset": offset} | parse(member))
                    size += len(member)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = "path string, offset long, record_type string, record_id string, uri string, refers_to string, payload_digest string, http_length long, payload binary"
    return byte_ranges(spark, path, range_bytes).mapInArrow(read, types)
