"""Write web pages as WARC archives and read archives back in parallel.

An archive is a row of gzip members, one per record. The reader needs no
index: each task takes a byte range, looks for the gzip magic and owns the
members that start inside its range. Compressed data can hold those three
bytes by chance, so a candidate counts only if its header and data decode; if
not, it is the continuation of the member before. A member torn apart by such
bytes just where a range ends is put together from both tasks' parts.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.session import bound_arrow_batches, ship_package
from blockframe.sinks.storage import run_folder

MAGIC = b"\x1f\x8b\x08"
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    return " ".join(value.split())


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None, date: str = DATE) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append(f"WARC-Target-URI: {_line(uri)}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, min_payload: int = 0, date: str = DATE) -> None:
    """Archive every row of ``pages(page_id, url, html)`` in the new folder ``path``.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one
    with the largest page_id is stored and the others refer to it. Null html
    is an empty payload, a null url leaves the field out, and a page without
    an id is stored in full under the id ``urn:page:``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "sha1", F.unhex(F.sha1("payload")))
    twins = (rows.where(F.length("payload") >= min_payload).groupBy("sha1")
             .agg(F.max("page_id").alias("origin"), F.count("*").alias("n")).where("n > 1").select("sha1", "origin"))
    folder = run_folder(spark, "payloads")
    twins.write.parquet(folder)
    twins = spark.read.parquet(folder)  # its size on disk tells Spark whether it can be broadcast
    linked = rows.join(twins, "sha1", "left").select(
        "page_id", "url", "payload",
        F.when((F.length("payload") >= min_payload) & (F.col("page_id") < F.col("origin")), F.col("origin")).alias("origin"))
    empty = zlib.compressobj(6, zlib.DEFLATED, 31).flush()

    def members(batches):
        for batch in batches:
            out = []
            for page, url, payload, origin in zip(*(c.to_pylist() for c in batch.columns)):
                data = record(f"urn:page:{'' if page is None else page}", url, payload,
                              None if origin is None else f"urn:page:{origin}", date)
                # The text writer ends each row with a zero byte, which is also the last byte of a
                # member that holds less than 16 MB. A larger one is followed by an empty member.
                out.append((data if data[-1] == 0 else data + empty)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    (linked.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parse_record(data: bytes) -> tuple | None:
    """Values of ``FIELDS`` of one decoded record; None if it isn't a record of a web page."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        return None
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit", "resource"):
        return None
    payload = rest[:int(fields["content-length"])]
    size = None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    full = kind != "revisit"
    digest = _digest(payload) if full else fields.get("warc-payload-digest", "").removeprefix("sha1:")
    refers = fields.get("warc-refers-to")
    return (fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-target-uri"),
            refers and refers.strip("<>"), digest, len(payload) if full else size and int(size), payload if full else None)


def _decode(data: bytes) -> tuple[bytes, bool] | None:
    """Content of a gzip member and whether the member is complete; None if ``data`` doesn't start one."""
    packer = zlib.decompressobj(31)
    try:
        content = packer.decompress(data)
    except zlib.error:
        return None
    return content, packer.eof


def _join_parts(parts):
    """Members from consecutive parts cut at the magic; yields (content, None) or (None, parts left over)."""
    held: list = []
    for part in parts:
        data = MAGIC + part[-1]
        if held:
            whole = _decode(b"".join(MAGIC + p[-1] for p in held) + data)
            if whole is None or not whole[1]:
                alone = _decode(data)
                if alone is None or not alone[1]:
                    held.append(part)
                    continue
                yield None, held  # the parts held belong to a member that other ranges complete
                whole = alone
            held = []
            yield whole[0], None
            continue
        found = _decode(data)
        if found is None or not found[1]:
            held.append(part)
        else:
            yield found[0], None
    if held:
        yield None, held


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of web pages (``FIELDS``) in all archives under ``path``.

    Digest and size of a stored payload are computed from it, those of a
    revisit are what its headers say of the full payload. Without ``payloads``
    that column is null. Other record types are skipped.
    """
    ship_package(spark)
    bound_arrow_batches(spark)
    schema = f"{FIELDS}, file string, start long, part long, data binary"
    names = [f.split()[0] for f in schema.split(", ")]
    cut = (spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
           .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                   F.col("value").cast("binary").alias("data")))

    def rows_of(parts):
        for content, left in _join_parts(parts):
            if left is not None:
                yield from ((None,) * 7 + p for p in left)
            elif content and (row := parse_record(content)):
                yield (row if payloads else row[:-1] + (None,)) + (None,) * 4

    types = pa.schema([(n, pa.binary() if n in ("payload", "data") else pa.int64() if n in (
        "payload_bytes", "start", "part") else pa.string()) for n in names])

    def read(batches):
        parts = ((file, start, n, data) for n, (file, start, data) in enumerate(
            row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))))
        out, size = [], 0
        for (_, start), group in groupby(parts, key=lambda p: p[:2]):
            if start == 0:
                next(group)  # what lies before the file's first magic
            for row in rows_of(group):
                out.append(dict(zip(names, row)))
                size += len(row[6] or b"") + len(row[-1] or b"")
                if size > 1 << 24 or len(out) >= 10_000:
                    yield pa.RecordBatch.from_pylist(out, types)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, types)

    folder = run_folder(spark, "records")
    cut.mapInArrow(read, schema).write.parquet(folder)
    found = spark.read.schema(schema).parquet(folder)

    def mend(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["start", "part"])
        rows = [r for r in rows_of(list(zip(frame["file"], frame["start"], frame["part"], frame["data"]))) if r[1]]
        return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})[names[:7]]

    torn = found.where("data is not null").groupBy("file").applyInPandas(mend, FIELDS)
    return found.where("data is null").select(*names[:7]).unionByName(torn)
