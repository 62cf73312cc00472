"""Web pages as WARC archives: a writer, and a reader that splits large files.

Every record is a gzip member of its own. The reader cuts files into byte
ranges for its tasks. A task looks for gzip's magic bytes in its range, keeps
the places where a WARC header can be decoded, and reads each record that
starts in the range, also where it ends beyond.

Tasks open archives through Arrow's file systems, so a folder may be local,
on HDFS or in an object store that all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written
from tradeledger.session import shuffle_partitions

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, bytes bigint, records bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"
_BLOCK = 1 << 16
_ID = "urn:page:"


def _open(path: str, mode: str):
    from pyarrow.fs import FileSystem

    files, name = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return files.open_output_stream(name, compression=None) if mode == "w" else io.BufferedReader(files.open_input_file(name), 1 << 20)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages with ``refers_to``: of equal payloads the largest page_id is the
    original, which the others name. NULL html counts as empty."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    originals = keyed.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return keyed.join(originals.drop("n"), "sha1", "left").select(
        "page_id", "url", "payload", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive for each partition and list them (path, bytes, records).

    ``pages`` needs page_id, url and html. A repeated or failed task leaves a
    file of another name, which the list does not hold.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, size, records, out = f"{folder}-{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None:
                    out = _open(path, "w")
                record = record_bytes(row.page_id, row.url, row.payload, row.refers_to, date)
                out.write(record)
                size, records = size + len(record), records + 1
        if out is not None:
            out.close()
            yield pd.DataFrame([(path, size, records)], columns=["path", "bytes", "records"])

    # Ids go to pandas as text: a column with NULLs would become floating point.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    return written(with_originals(pages).withColumns(ids).mapInPandas(write, ARCHIVES), "archives")


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of gzipped WARC files (``path`` and ``bytes`` of each).

    Returns page_id, url, record_type, refers_to, payload_digest and
    payload_bytes. Of a response, digest and length are taken from the payload
    as read; a revisit gives those of the payload it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, start in batch[["path", "start"]].itertuples(index=False):
                rows = []
                with _open(path, "r") as file:
                    for record in records_in_range(file, int(start), int(start) + range_bytes):
                        rows.append(parse_record(record))
                        if len(rows) == 10_000:
                            yield _frame(rows, names)
                            rows = []
                yield _frame(rows, names)

    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = archives.select("path", starts.alias("start"))
    # With a number given, adaptive execution does not merge the ranges, which are tiny rows, into one task.
    return ranges.repartition(shuffle_partitions(archives.sparkSession), "path", "start").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def records_in_range(file: io.BufferedReader, start: int, end: int) -> Iterator[bytes]:
    """Every WARC record whose gzip member starts in [start, end)."""
    at = start
    while at < end:
        file.seek(at)
        block = file.read(_BLOCK)
        found = block.find(MAGIC)
        if found < 0:
            if len(block) < _BLOCK:
                return
            at += _BLOCK - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        record, length = _member(file, at)
        if length:
            yield record
        at += length or 1


def _member(file: io.BufferedReader, at: int) -> tuple[bytes, int]:
    """The record in the gzip member at a position, and the member's length; 0 if there is none."""
    file.seek(at)
    unzip, parts, read, checked = zlib.decompressobj(31), [], 0, False
    try:
        while not unzip.eof:
            data = file.read(_BLOCK)
            if not data:
                return b"", 0
            read += len(data)
            parts.append(unzip.decompress(data))
            if not checked and sum(map(len, parts)) >= 5:
                checked = True
                if not b"".join(parts).startswith(b"WARC/"):
                    return b"", 0
    except zlib.error:
        return b"", 0
    return (b"".join(parts), read - len(unzip.unused_data)) if checked else (b"", 0)


def parse_record(record: bytes) -> tuple:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        lengths = [h.split(b":")[1] for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:")]
        digest, size = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), int(lengths[0]) if lengths else None
    else:
        digest, size = sha1_base32(payload), len(payload)
    return (
        _page(fields.get("WARC-Record-ID")),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        _page(fields.get("WARC-Refers-To")),
        digest,
        size,
    )


def _page(identifier: str | None) -> int | None:
    number = (identifier or "").strip("<>").removeprefix(_ID)
    return int(number) if number.lstrip("-").isdigit() else None
