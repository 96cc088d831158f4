"""Web archives: write pages as WARC records and read them back.

Responses are stored with chunked transfer framing.  A record whose block is
larger than a segment is followed by continuation records, which the reader
groups by the origin's identifier, orders by segment number and checks against
the total length before it decodes the framing.
"""

from __future__ import annotations

import gzip
import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.storage import saved

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096
LEAST_REVISIT_BYTES = 100
# An archive is read as one value, so its size is limited; a segment is a record.
ARCHIVE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
RECORD_COLUMNS = (
    "record_id string, record_type string, url string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_bytes long, block binary"
)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame ``payload`` for chunked transfer."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP response, without its chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _segments(block: bytes, size: int) -> list[bytes]:
    """Cut ``block`` at character boundaries, so that every part is valid text."""
    parts, at = [], 0
    while len(block) - at > size:
        cut = at + size
        while block[cut] & 0xC0 == 0x80:
            cut -= 1
        parts.append(block[at:cut])
        at = cut
    return [*parts, block[at:]]


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` (and continuations) below ``path``.

    Of rows with equal payloads of ``LEAST_REVISIT_BYTES`` or more, those with
    the smallest ``page_id`` are responses and the others refer to it as
    revisits.  A null ``html`` is an empty payload, a null ``url`` is left out,
    a null ``page_id`` takes no part in the choice of the smallest.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = saved(
        rows.where(F.length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 and first_id is not null")
        .select("digest", "first_id"),
        "repeated_payloads",
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in zip(*batch.columns, strict=True):
                page_id, url, payload, digest, first_id = (x.as_py() for x in row)
                name = f"<urn:page:{page_id}:{digest[:16]}>"
                common = {"WARC-Date": date, "WARC-Target-URI": url and quote(url, safe=string.punctuation)}
                fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Payload-Digest": f"sha256:{digest}"}
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                if first_id is not None and first_id != page_id:
                    refers = {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first_id}:{digest[:16]}>"}
                    records.append(_record(fields | common | refers, http + b"\r\n"))
                    continue
                block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                parts = _segments(block, segment_bytes)
                if len(parts) > 1:
                    fields["WARC-Segment-Number"] = 1
                records.append(_record(fields | common, parts[0]))
                for i, part in enumerate(parts[1:], 2):
                    follows = {
                        "WARC-Type": "continuation",
                        "WARC-Record-ID": f"{name[:-1]}:{i}>",
                        "WARC-Segment-Number": i,
                        "WARC-Segment-Origin-ID": name,
                        "WARC-Segment-Total-Length": len(block) if i == len(parts) else None,
                    }
                    records.append(_record(follows | common, part))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    (
        rows.join(repeated, "digest", "left")
        .select("page_id", "url", "payload", "digest", "first_id")
        .mapInArrow(run, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // segment_bytes))
        .text(path)
    )


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one archive, as ``RECORD_COLUMNS`` lists them."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        get = fields.get
        number = [int(x) if (x := get(f"warc-segment-{k}")) else None for k in ("number", "total-length")]
        digest = (get("warc-payload-digest") or "").rpartition(":")[2] or None
        yield (
            *(get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")),
            digest,
            get("warc-segment-origin-id"),
            *number,
            stream.read(int(fields["content-length"])),
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``, segments put together.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest`` (as the archive states it), ``complete`` and ``payload``.
    A record with a missing segment, or whose length is not the stated total, has
    ``complete`` false and a null payload, as has a revisit a null payload.
    Continuations without their origin are left out; repeated ones count once.
    """
    schema = spark.createDataFrame([], RECORD_COLUMNS).schema
    names = schema.names
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_py()
                stream = io.BytesIO(raw)
                if raw[:2] == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                rows, size = [], 0
                for row in _parse(stream):
                    rows.append(row)
                    size += len(row[-1])
                    if size > BATCH_BYTES:
                        yield to_batch(rows)
                        rows, size = [], 0
                yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    records = saved(files.mapInArrow(parse, schema), "records")
    own = ["record_id", "record_type", "url", "refers_to", "payload_digest"]
    single = records.where("segment is null").select(*own, F.lit(True).alias("complete"), "block")
    segment = F.struct("segment", "total_bytes", "block")
    parts = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in own[1:]),
            F.sort_array(F.collect_set(segment)).alias("parts"),
        )
        .where("record_type is not null")
    )
    joined = F.array_join(F.transform("parts", lambda x: x.block.cast("string")), "").cast("binary")
    whole = (F.element_at("parts", -1).segment == F.size("parts")) & (
        F.array_max("parts.total_bytes") == F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + F.length(x.block))
    )
    parts = parts.select(*own, F.coalesce(whole, F.lit(False)).alias("complete"), joined.alias("block"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, complete, blocks = (batch.column(i).to_pylist() for i in (1, 5, 6))
            payloads = [
                http_payload(b) if ok and k != "revisit" else None
                for k, ok, b in zip(kind, complete, blocks, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(payloads, pa.binary())], names=[*own, "complete", "payload"]
            )

    return single.unionByName(parts).mapInArrow(
        decode, ", ".join(f"{c} string" for c in own) + ", complete boolean, payload binary"
    )


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives below ``path``, read them back and describe
    each page's payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``; revisits take the length from the response they name.
    """
    write_archives(pages, path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+):", 1)
    back = saved(
        read_archives(pages.sparkSession, path).select(
            F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+):', 1) as long)").alias("page_id"),
            "record_id",
            "record_type",
            F.length("payload").cast("long").alias("own_bytes"),
            F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
            F.when(F.col("refers_to").isNotNull(), page("refers_to").cast("long")).alias("refers_to"),
            F.col("refers_to").alias("named"),
        ),
        "archived_pages",
    )
    named = back.where("record_type = 'response'").groupBy(F.col("record_id").alias("named")).agg(F.max("own_bytes").alias("named_bytes"))
    # Responses name no other record; joining them too would gather them all under one key.
    own = back.where("named is null").withColumn("named_bytes", F.lit(None).cast("long"))
    return own.unionByName(back.where("named is not null").join(named, "named", "left")).select(
        "page_id", F.coalesce("own_bytes", "named_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
