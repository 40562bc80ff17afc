"""Web archives: pages written as WARC records and read back.

A record is one gzip member, so a reader can stop and start between records.
Payloads that occur more than once are stored once: the others become revisit
records that name the first.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.tables import stored
from feedtally.streaming.workspace import run_folder

# Payloads shorter than this are stored each time.
LEAST_REVISIT = 100
RECORD_URN = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


def with_revisits(pages: DataFrame, page: str, payload: str, least: int = LEAST_REVISIT) -> DataFrame:
    """``pages`` with ``digest`` (SHA-256 of the payload), ``record_type`` and ``refers_to``.

    Of equal payloads of ``least`` bytes or more, the smallest ``page`` is the
    response, and so are rows that repeat its id; others are revisits that
    refer to it. Rows without an id are revisits if any equal payload has one.
    """
    rows = pages.withColumns({"digest": F.sha2(payload, 256), "_large": F.octet_length(payload) >= least})
    # Only payloads that occur again need a partner; they are found by digest, without the payloads.
    first = (
        rows.where("_large").groupBy("digest").agg(F.min(page).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select("digest", "_first", F.lit(True).alias("_large"))
    )
    again = F.col("_first").isNotNull() & ~F.col(page).eqNullSafe(F.col("_first"))
    return (
        rows.join(first.hint("shuffle_hash"), ["digest", "_large"], "left")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(again, F.col("_first")))
        .drop("_large", "_first")
    )


def record(page: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP headers and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in uri or "")
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{RECORD_URN}{'' if page is None else page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    member = zlib.compressobj(wbits=31)
    return member.compress(head.encode()) + member.compress(block) + member.compress(b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, page: str, uri: str, payload: str, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (see :func:`with_revisits`) as archives in ``folder``; returns their ``path`` and ``records``.

    Every task writes one archive under a name of its own. An attempt that
    fails or is repeated may leave a file behind, but only archives of
    finished attempts are listed in what is returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystems.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for key, target, body, digest, refers_to in zip(*(c for c in batch.columns), strict=True):
                    out.write(record(key.as_py(), target.as_py(), body.as_py(), digest.as_py(), refers_to.as_py(), date))
                    records += 1
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])], names=["path", "records"])

    rows = pages.select(
        F.col(page).cast("long"), F.col(uri).cast("string"), F.col(payload).cast("binary"), "digest", F.col("refers_to").cast("long")
    )
    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


class ArchiveError(ValueError):
    """An archive that doesn't hold what its headers say."""


def members(source: pa.NativeFile) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``source``, each as its inflated parts; a member must be read before the next."""
    data = source.read(CHUNK)
    while data:
        inflate = zlib.decompressobj(wbits=31)

        def parts() -> Iterator[bytes]:
            nonlocal data
            while not inflate.eof:
                if not data and not (data := source.read(CHUNK)):
                    raise ArchiveError("the archive ends inside a record")
                part = inflate.decompress(data, CHUNK)
                data = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
                if part:
                    yield part

        yield parts()
        data = data or source.read(CHUNK)


def framed(parts: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """A record's headers, in lower case, and its block, as long as the headers say and verified by digest."""
    data = b""
    while b"\r\n\r\n" not in data:
        part = next(parts, None)
        if part is None:
            raise ArchiveError("a record has no end of headers")
        data += part
    head, _, start = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/"):
        raise ArchiveError(f"not a WARC record: {version[:20]!r}")
    block = b"".join([start, *parts])
    length = int(headers["content-length"])
    if block[length:] != b"\r\n\r\n":
        raise ArchiveError("a record's length differs from its Content-Length")
    block = block[:length]
    if base64.b32encode(hashlib.sha1(block).digest()).decode() != headers["warc-block-digest"].removeprefix("sha1:"):
        raise ArchiveError(f"damaged record {headers['warc-record-id']}")
    return headers, block


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in the column ``path``, each archive read from start to end by one task.

    Returns ``page_id``, ``uri``, ``record_type``, ``digest``, ``refers_to``,
    ``payload_bytes`` and ``payload`` (null without ``payloads``). Revisits
    hold no payload, so both are null for them; see :func:`with_sizes`. A
    record whose length or digests are wrong is an error.
    """
    names = ["page_id", "uri", "record_type", "digest", "refers_to", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(RECORD_URN)
        return int(digits) if digits else None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, at = filesystems.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(at, compression=None) as source:
                for parts in members(source):
                    headers, block = framed(parts)
                    size, body, digest = None, None, headers["warc-payload-digest"].removeprefix("sha256:")
                    if headers["warc-type"] == "response":
                        body = block.partition(b"\r\n\r\n")[2]
                        size = len(body)
                        if hashlib.sha256(body).hexdigest() != digest:
                            raise ArchiveError(f"damaged payload of {headers['warc-record-id']}")
                    rows.append((
                        number(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], digest,
                        number(headers.get("warc-refers-to")), size, body if payloads else None,
                    ))
                    held += len(body or b"") if payloads else 0
                    if len(rows) == 4096 or held > CHUNK * 8:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    schema = "page_id long, uri string, record_type string, digest string, refers_to long, payload_bytes long, payload binary"
    paths = archives.select("path")
    # Spark merges small partitions, and names are small, unless their number is given.
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(read, schema)


def with_sizes(records: DataFrame) -> DataFrame:
    """``records`` with the ``payload_bytes`` of revisits taken from the responses they refer to."""
    responses = records.where("record_type = 'response'").groupBy(
        F.col("page_id").alias("refers_to"), "digest"
    ).agg(F.max("payload_bytes").alias("_bytes"))
    return records.join(responses, ["refers_to", "digest"], "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "_bytes")
    ).select(*records.columns)


def round_trip(pages: DataFrame, page: str, uri: str, payload: str) -> DataFrame:
    """Archives ``pages`` in a new folder below the checkpoint directory and returns the records read back."""
    folder = run_folder(pages.sparkSession, "warc").output("archives")
    return read_archives(write_archives(with_revisits(pages, page, payload), page, uri, payload, folder), payloads=False)
