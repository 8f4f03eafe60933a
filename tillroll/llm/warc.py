"""Web archives: WARC files with one Zstandard frame for each record.

Each file starts with a skippable frame that holds the dictionary with which
its records are compressed. A page whose payload another one has already is
written as a ``revisit`` that refers to it, without the payload.

Spark's text writer makes the files. Its separator between two rows is itself
an empty skippable frame, so what it writes are plain Zstandard files.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, utf8

# Payloads below this size are always written in full.
MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 32 << 20  # of payload in each file, about
# The dictionary is fitted on this many pages, and this much of each.
DICTIONARY_PAGES = 256
DICTIONARY_CHARS = 16384
DICTIONARY_BYTES = 32768
DATE = "1970-01-01T00:00:00Z"
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_SEPARATOR = "P*M\x18\0\0\0\0"  # magic number and length of an empty skippable frame
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for these pages; empty if there are too few to fit one."""
    pages = pages.where("length(html) > 0").withColumn("h", F.xxhash64("page_id", "url"))
    drawn = [row.h for row in pages.select("h").distinct().orderBy("h").limit(DICTIONARY_PAGES).collect()]
    # Only the drawn pages' beginnings are sent, one for each hash.
    starts = pages.where(F.col("h").isin(drawn)).select("h", F.substring("html", 1, DICTIONARY_CHARS).alias("html"))
    sample = [row.html.encode() for row in starts.groupBy("h").agg(F.min("html").alias("html")).orderBy("h").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id, url: str | None, payload: bytes, digest: str, original) -> bytes:
    revisit = original is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{_PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        *([("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<{_PAGE}{original}>")] if revisit else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to new files
    under ``path``.

    A null ``html`` is an empty payload. Of equal payloads, that of the smallest
    ``page_id`` is written in full; so are rows that repeat this id, and all
    payloads under ``MIN_SHARED_BYTES``. Other columns are ignored."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    spark = pages.sparkSession
    dictionary = train_dictionary(pages)
    total = pages.agg(F.sum(F.octet_length("html").cast("long"))).first()[0] or 0
    archives = int(total // archive_bytes) + 1

    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(shared, "digest", "left").withColumn(
        "original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    )
    pages = pages.withColumn("archive", F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)))

    def compress(batch: pa.RecordBatch) -> list:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        columns = [batch.column(name).to_pylist() for name in ("page_id", "url", "digest", "original")]
        rows = zip(*columns, utf8(batch.column("html")), strict=True)
        return [[
            compressor.compress(_record(page_id, url, html, digest, original))
            for page_id, url, digest, original, html in rows
        ]]

    records = add_columns(pages, "frame binary", compress).select("archive", F.lit(1).alias("place"), "page_id", "frame")
    first = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary
    heads = spark.range(archives).select(
        F.col("id").alias("archive"), F.lit(0).alias("place"), F.lit(None).cast("long").alias("page_id"),
        F.lit(first).alias("frame"),
    )
    rows = heads.unionByName(records).repartition(archives, "archive").sortWithinPartitions("archive", "place", "page_id")
    rows = rows.select("archive", F.col("frame").cast("string").alias("frame"))
    rows.write.partitionBy("archive").option("lineSep", _SEPARATOR).text(path)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, by its blocks."""
    head = bytes(data[at : at + 18])
    at += zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def _frames(data: memoryview) -> Iterator[bytes]:
    """The records of an archive, one for each frame."""
    magic, size = struct.unpack_from("<II", data)
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    known = zstandard.ZstdCompressionDict(bytes(data[8 : 8 + size])) if size else None
    reader = zstandard.ZstdDecompressor(dict_data=known)
    at = 8 + size
    while at < len(data):
        if struct.unpack_from("<I", data, at)[0] in _SKIPPABLE:
            at += 8 + struct.unpack_from("<I", data, at + 4)[0]
            continue
        end = _frame_end(data, at)
        yield reader.decompress(data[at:end])
        at = end


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    start, *lines = head.split(b"\r\n")
    if not start.startswith(first):
        raise ValueError(f"not a {first.decode()} header: {start[:40]!r}")
    return {name.strip().lower(): value.strip() for name, value in (x.decode().split(":", 1) for x in lines)}


def parse_record(record: bytes) -> tuple:
    """(page_id, url, record_type, payload, payload_bytes, payload_digest,
    refers_to); raises ValueError where lengths or digests don't agree."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/")
    block = rest[: int(fields["content-length"])]
    if rest[len(block) :] != b"\r\n\r\n" or len(block) != int(fields["content-length"]):
        raise ValueError("the record's length is not that of its header")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(http, b"HTTP/")["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("the payload is not the one that the header describes")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix(f"<{_PAGE}").removesuffix(">")
        return int(number) if number else None

    return (
        page("warc-record-id"), fields["warc-target-uri"], fields["warc-type"],
        None if revisit else payload.decode(), size, digest, page("warc-refers-to"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, one row each: ``page_id``,
    ``url``, ``record_type``, ``html`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` and ``refers_to``. A broken record fails the job."""
    names = ["page_id", "url", "record_type", "html", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for content in batch.column(0):
                found: list[tuple] = []
                for record in _frames(memoryview(content.as_buffer())):
                    found.append(parse_record(record))
                    if len(found) == 500:
                        yield table(found)
                        found = []
                if found:
                    yield table(found)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(
        rows, "page_id long, url string, record_type string, html string, payload_bytes long, payload_digest string, refers_to long"
    )
