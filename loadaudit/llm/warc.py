"""Web archives: written as one gzip stream, normalised to one member per record.

A crawler's archive may be a single gzip stream, which can only be read from
its beginning.  ``normalise_archives`` inflates each such file once, rewrites
every record as a gzip member of its own and lists the members' places in an
index beside the file, after which any record can be read alone.  Pages whose
content an archive set already holds become short revisit records on the way.

Archives lie in the shared folder.  Every attempt of a task writes files of its
own, and only those that finished tasks report are read further.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import buckets, mounted_folder
from loadaudit.llm.tables import stored

ARCHIVE_BYTES = 32 << 20  # inflated size after which a new archive is begun
REVISIT_BYTES = 1000      # smaller payloads are repeated in full
_CHUNK = 1 << 18
_GZIP = 31                # zlib's window bits for gzip members


def _record(kind: str, page_id, url: str | None, date: str, digest: str, size: int,
            payload: bytes, refers_to=None) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:  # characters that would end the line are escaped
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every record of inflated archive bytes."""
    held = bytearray()

    def fill(enough) -> bool:
        while not enough():
            chunk = next(chunks, None)
            if chunk is None:
                return False
            held.extend(chunk)
        return True
    while fill(lambda: b"\r\n\r\n" in held):
        at = held.index(b"\r\n\r\n") + 4
        fields = _fields(bytes(held[:at]))
        end = at + int(fields["Content-Length"])
        if not fill(lambda: len(held) >= end + 4):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[at:end])
        del held[:end + 4]
    if held:
        raise ValueError("the archive ends within a record's headers")


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    with open(path, "rb") as file:
        inflate = zlib.decompressobj(_GZIP)
        while data := file.read(_CHUNK):
            while data:
                yield inflate.decompress(data)
                data = inflate.unused_data
                if inflate.eof:
                    inflate = zlib.decompressobj(_GZIP)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", level: int = 1) -> DataFrame:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a response record.

    Returns ``archive`` (a path), ``position`` in it, ``page_id``, ``digest``
    and ``payload_bytes``.  A null ``html`` is an empty payload, a null ``url``
    is left out; other columns are ignored.
    """
    folder = mounted_folder(pages.sparkSession, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, size, position = None, 0, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(batch[c] for c in ("page_id", "url", "html"))):
                if file is None:
                    path, size, position = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file, deflate = open(path, "wb"), zlib.compressobj(level, wbits=_GZIP)
                payload = (html.as_py() or "").encode()
                digest = _digest(payload)
                record = _record("response", page_id.as_py(), url.as_py(), date, digest, len(payload), payload)
                file.write(deflate.compress(record))
                rows.append((path, position, page_id.as_py(), digest, len(payload)))
                size, position = size + len(record), position + 1
                if size >= ARCHIVE_BYTES:
                    file.write(deflate.flush())
                    file.close()
                    file = None
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()))],
                    ["archive", "position", "page_id", "digest", "payload_bytes"])
        if file is not None:
            file.write(deflate.flush())
            file.close()

    return stored(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
                  .mapInArrow(run, "archive string, position long, page_id long, digest string, payload_bytes long"),
                  "archived_pages")


def revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``: the page that holds an equal payload in full, or null.

    Of equal payloads of ``REVISIT_BYTES`` or more, the largest ``page_id`` stays.
    """
    place = F.struct("page_id", "archive", "position")
    large = (F.col("payload_bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull()
    kept = records.filter(large).groupBy("digest").agg(F.max(place).alias("kept"), F.count(F.lit(1)).alias("n"))
    return records.join(kept.filter("n > 1").drop("n"), "digest", "left").withColumn(
        "refers_to", F.when(large & (F.col("kept") != place), F.col("kept.page_id"))).drop("kept")


def normalise_archives(records: DataFrame, level: int = 6) -> DataFrame:
    """Rewrite archives with one gzip member per record and an index beside each file.

    ``records`` lists ``archive``, ``position`` and ``refers_to``; a record that
    refers to another becomes a revisit without payload.  Returns ``archive``
    (the new path) and ``records``.  An index line holds a record's id, offset
    and length.
    """
    folder = mounted_folder(records.sparkSession, "normalised")

    def rewrite(archive: str, refers: dict[int, int]) -> dict:
        path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with open(path, "wb") as file, open(f"{path}.idx", "w") as index:
            position = -1
            for position, (fields, block) in enumerate(read_records(inflated(archive))):
                head, payload = block.split(b"\r\n\r\n", 1)
                to = refers.get(position)
                record = _record("response" if to is None else "revisit", fields["WARC-Record-ID"][10:-1],
                                 fields.get("WARC-Target-URI"), fields["WARC-Date"],
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload),
                                 payload if to is None else b"", to)
                deflate = zlib.compressobj(level, wbits=_GZIP)
                member = deflate.compress(record) + deflate.flush()
                file.write(member)
                index.write(f"{fields['WARC-Record-ID']} {offset} {len(member)}\n")
                offset += len(member)
        return {"archive": path, "records": position + 1}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, refers = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if archive not in (None, row["archive"]):
                    yield pa.RecordBatch.from_pylist([rewrite(archive, refers)])
                    refers = {}
                archive = row["archive"]
                if row["refers_to"] is not None:
                    refers[row["position"]] = row["refers_to"]
        if archive is not None:
            yield pa.RecordBatch.from_pylist([rewrite(archive, refers)])

    # A number of partitions keeps adaptive execution from merging them: the lists are short, the archives aren't.
    return stored(records.select("archive", "position", "refers_to").repartition(buckets(records.sparkSession), "archive")
                  .sortWithinPartitions("archive").mapInArrow(run, "archive string, records long"), "normalised_archives")


def read_record(path: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record of a normalised archive, read by its place in the index."""
    with open(path, "rb") as file:
        file.seek(offset)
        return next(read_records(iter([zlib.decompress(file.read(length), _GZIP)])))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of normalised archives, each read through the index.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (hex
    SHA-1), both of the full payload for revisits too, ``record_type``,
    ``refers_to`` and ``html`` (null for revisits).  A payload that doesn't
    match its digest raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                rows, held = [], 0
                with open(f"{path}.idx") as index:
                    for line in index:
                        _, offset, length = line.rsplit(" ", 2)
                        fields, block = read_record(path, int(offset), int(length))
                        head, payload = block.split(b"\r\n\r\n", 1)
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                        if kind == "response" and _digest(payload) != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                        page, to = fields["WARC-Record-ID"][10:-1], fields.get("WARC-Refers-To")
                        rows.append({"page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"),
                                     "payload_bytes": int(_fields(head)["Content-Length"]),
                                     "payload_digest": base64.b32decode(digest).hex(), "record_type": kind,
                                     "refers_to": int(to[10:-1]) if to else None,
                                     "html": payload.decode() if kind == "response" else None})
                        held += len(payload)
                        if held >= 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("html", pa.string())])
    return archives.select("archive").repartition(buckets(archives.sparkSession)).mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, html string")
