"""Write and read web archives with segmented records.

Long records are split into segments: a first record and continuation records
that name it. Every record has an identifier of its own; pages are known by
their target address, which may repeat. Reading groups continuations by the
record they belong to, orders them by segment number, checks the total length,
decodes the chunked transfer framing of the HTTP response inside and compares
the payload with its digest. Pages with equal payloads are
stored once; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.storage import open_folder, stored

# The profile of revisits whose payload equals that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
# Copies of one payload are spread over so many join keys.
SALTS = 32
RECORD = ("record_id string, target_uri string, record_type string, refers_to string, payload_digest string, origin_id string, "
          "segment int, total_length long, block binary")
DOCUMENT = ("record_id string, target_uri string, record_type string, refers_to string, payload_digest string, complete boolean, "
            "payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_response(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """An HTTP response with ``payload`` in chunked transfer framing."""
    chunks = [payload[i:i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    body = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks)
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n%s0\r\n\r\n" % body


def http_payload(block: bytes) -> tuple[bytes | None, int]:
    """Payload and its length, from an HTTP response. A response without body
    gives the length its headers state; broken chunk framing gives no payload."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    if fields.get(b"transfer-encoding") != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None, 0
        start = end + 2
        if not size:
            payload = b"".join(out)
            return payload, len(payload)
        if end < 0 or body[start + size:start + size + 2] != b"\r\n":
            return None, 0
        out.append(body[start:start + size])
        at = start + size + 2


def _record(kind: str, record_id: str, uri: str, block: bytes, **fields: str | int | None) -> bytes:
    now = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": now, "WARC-Target-URI": uri} | {
        f"WARC-{k.replace('_', '-')}": v for k, v in fields.items() if v is not None} | {"Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def page_records(uri: str, payload: bytes, refers_to: str | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The archive records of one page, in order. ``refers_to`` is the address
    of the page that holds the payload, if another one does."""
    record_id = uuid.uuid4().urn
    digest = f"sha1:{payload_digest(payload)}"
    if refers_to:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record("revisit", record_id, uri, head, Profile=SAME_PAYLOAD, Refers_To_Target_URI=refers_to, Payload_Digest=digest)
        return
    block = http_response(payload)
    if len(block) <= segment_bytes:
        yield _record("response", record_id, uri, block, Payload_Digest=digest)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        part = block[at:at + segment_bytes]
        if number == 1:
            yield _record("response", record_id, uri, part, Payload_Digest=digest, Segment_Number=1)
        else:
            last = at + segment_bytes >= len(block)
            yield _record("continuation", uuid.uuid4().urn, uri, part, Segment_Origin_ID=f"<{record_id}>",
                          Segment_Number=number, Segment_Total_Length=len(block) if last else None)


def read_records(source: io.BufferedIOBase) -> Iterator[dict]:
    """Every record of an unpacked archive as a row of ``RECORD``."""
    while line := source.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        link = {k: fields[k].strip("<>") if k in fields else None
                for k in ("warc-record-id", "warc-segment-origin-id")}
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield {"record_id": link["warc-record-id"], "target_uri": fields.get("warc-target-uri"),
               "record_type": fields.get("warc-type"), "refers_to": fields.get("warc-refers-to-target-uri"),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "origin_id": link["warc-segment-origin-id"] or (link["warc-record-id"] if number else None),
               "segment": number and int(number), "total_length": total and int(total),
               "block": source.read(int(fields["content-length"]))}


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 0, key: str = "page_id",
                   html: str = "html") -> DataFrame:
    """Write all pages to compressed archives; returns their paths.

    Of pages with equal payloads of at least ``min_shared_bytes`` the one with
    the largest key holds the payload. Null html is an empty payload, a null key
    has no number in its address; rows with equal keys and payloads are all
    stored in full. Only archives of task
    attempts that succeeded are returned.
    """
    rows = pages.select(F.col(key).alias("k"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "salt": F.pmod(F.xxhash64("k"), F.lit(SALTS))})
    shared = (rows.where(F.length("payload") >= min_shared_bytes).groupBy("digest")
              .agg(F.max("k").alias("holder"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "holder", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")))
    planned = rows.join(stored(shared, "shared_payloads"), ["digest", "salt"], "left").select(
        "k", "payload", F.when(F.col("holder") != F.col("k"), F.col("holder")).alias("holder"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as sink:
            for batch in batches:
                for i in range(0, batch.num_rows, 256):
                    part = batch.slice(i, 256)
                    for k, payload, holder in zip(*(c.to_pylist() for c in part.columns), strict=True):
                        to = None if holder is None else f"urn:page:{holder}"
                        for record in page_records(f"urn:page:{'' if k is None else k}", payload, to):
                            sink.write(gzip.compress(record, 5, mtime=0))
                        count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "pages": [count]})

    return stored(planned.mapInArrow(run, "path string, pages long"), "archives").where("pages > 0")


def read_archives(archives: DataFrame) -> DataFrame:
    """All documents of the archives at ``path``, with segments put together.

    ``complete`` is false, and the payload null, where segments are missing or
    repeated, the total length differs, chunk framing is broken, or the payload
    does not have the digest that its record states.
    """
    def payload(record_type: str, digest: str | None, blocks: list[bytes] | None) -> tuple[bytes | None, int]:
        if blocks is None:
            return None, 0
        found, size = http_payload(b"".join(blocks))
        damaged = found is not None and record_type != "revisit" and digest and payload_digest(found) != digest
        return (None, 0) if damaged else (found, size)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = open_folder(path)
                rows: list[dict] = []
                with system.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for record in read_records(source):
                        rows.append(record)
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, pa.string()) for n in ("record_id", "target_uri", "record_type", "refers_to", "payload_digest", "origin_id")]
                       + [("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
    records = archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(scan, RECORD)
    records = stored(records, "records")
    names = ["record_id", "target_uri", "record_type", "refers_to", "payload_digest"]
    single = records.where("segment is null").select(*names, F.lit(True).alias("complete"), F.array("block").alias("blocks"))
    # A group is one record's segments, so it is no larger than that record.
    parts = (records.where("segment is not null").groupBy("origin_id")
             .agg(F.array_sort(F.collect_list(F.struct("segment", *names, "total_length", "block"))).alias("s")))
    numbers, length = F.col("s.segment"), F.aggregate("s", F.lit(0).cast("long"), lambda a, x: a + F.length(x["block"]))
    whole = F.coalesce((numbers == F.sequence(F.lit(1), F.size("s"))) & (F.array_max("s.total_length") == length), F.lit(False))
    joined = parts.select(*[F.col("s")[0][n].alias(n) for n in names], whole.alias("complete"), F.col("s.block").alias("blocks"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                kind, digest, ok, blocks = (part.column(c).to_pylist() for c in (2, 4, 5, 6))
                found = [payload(k, d, b if o else None) for k, d, o, b in zip(kind, digest, ok, blocks, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:5], pa.array([p is not None for p, _ in found]), pa.array([n for _, n in found], pa.int64()),
                     pa.array([p for p, _ in found], pa.binary())], fields)

    fields = [f.split()[0] for f in DOCUMENT.split(", ")]
    return single.union(joined).mapInArrow(decode, DOCUMENT)
