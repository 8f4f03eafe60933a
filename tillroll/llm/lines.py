"""Repeated lines: keep a line that many documents have in one of them only.

Most lines of a corpus occur once, so they should not be shuffled to find those
that don't. Two Bloom filters tell them apart: the first holds the lines seen
once, the second those that came up when the first had them already. Lines
outside the second filter are unique for certain. Only the others, repeats and a
few false alarms, go over the network to be counted exactly and to find the last
document of each.

The filters are built in slices: every task sends eight bytes for each of its
distinct lines to the slice that the line's hash names. The second filter is
given to all tasks and has a fixed size. Where a corpus has more lines than it
can tell apart, more of them are counted exactly, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillroll.llm.batches import add_columns, stage, utf8

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SLICES = 64
SLICE_BITS = 1 << 23  # of each filter
# So many hashes are held by a task before it sends them on.
HELD_HASHES = 1 << 20
# A line with this part of all suspected rows is joined without a shuffle; there
# can't be more such lines than this number.
FREQUENT = 10_000
_SPACE = b"\t\n\v\f\r "
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_INNER_BYTES = bytes(range(0x80, 0xC0))  # of a UTF-8 character, all but the first


def line_key(line: bytes) -> bytes | None:
    """The digest of a line without outer white space and upper case; None for
    short lines, which are never repeats."""
    line = line.strip(_SPACE)
    if len(line) < MIN_CHARS or len(line.translate(None, _INNER_BYTES)) < MIN_CHARS:
        return None
    return xxh3_128_digest(line.translate(_LOWER))


def line_keys(text: bytes | None) -> set[bytes]:
    return set(map(line_key, (text or b"").split(b"\n"))) - {None}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash within its slice."""
    low = np.uint64(SLICE_BITS - 1)
    return hashes & low, (hashes >> np.uint64(23)) & low


def _slice_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)).astype(np.int64)


def _sent_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slice, hashes) of a task's lines. A line of several documents is sent twice."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(counts, 2))  # sorted, so slices are runs
        ends = np.searchsorted(_slice_of(hashes), np.arange(SLICES + 1))
        rows = {i: hashes[a:b].tobytes() for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b}
        columns = [pa.array(rows.keys(), pa.int32()), pa.array(rows.values(), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["slice", "hashes"])

    held, size = [np.empty(0, np.uint64)], 0
    for batch in batches:
        found = [key for text in utf8(batch.column(0)) for key in line_keys(text)]
        held.append(_hashes(found))
        size += len(found)
        if size >= HELD_HASHES:
            yield packed(held)
            held, size = [np.empty(0, np.uint64)], 0
    if size:
        yield packed(held)


def _seen_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slice, bits) of the second filter, from rows sorted by slice."""

    def packed(at: int, twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([at], pa.int32()), pa.array([np.packbits(twice).tobytes()])], names=["slice", "bits"]
        )

    at = once = twice = None
    for batch in batches:
        for number, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if number != at:
                if at is not None:
                    yield packed(at, twice)
                at, once, twice = number, np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
            hashes = np.frombuffer(data, np.uint64)
            again = np.append(False, hashes[1:] == hashes[:-1])
            one, other = _places(hashes)
            again |= once[one] & once[other]
            for bits in (one, other):
                twice[bits[again]] = True
                once[bits] = True
    if at is not None:
        yield packed(at, twice)


def repeat_filter(docs: DataFrame) -> np.ndarray:
    """The filter of lines seen twice, one row of bytes for each slice."""
    sent = docs.select("text").mapInArrow(_sent_hashes, "slice int, hashes binary")
    slices = sent.repartition(SLICES, "slice").sortWithinPartitions("slice").mapInArrow(_seen_twice, "slice int, bits binary")
    bits = np.zeros((SLICES, SLICE_BITS // 8), np.uint8)
    for row in slices.collect():  # of a fixed size in all
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits


def suspected(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have come up twice."""
    at = _slice_of(hashes)
    found = np.ones(len(hashes), bool)
    for place in _places(hashes):
        found &= (bits[at, (place >> np.uint64(3)).astype(np.int64)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return found


def _repeated_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """(doc_id, __dropped): for each document the keys of the lines it loses."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs))

    def suspects(batch: pa.RecordBatch) -> list:
        rows = []
        for text in utf8(batch.column(1)):
            keys = list(line_keys(text))
            rows.append([keys[i] for i in np.flatnonzero(suspected(known.value, _hashes(keys))).tolist()] if keys else [])
        return [rows]

    found = add_columns(docs, "keys array<binary>", suspects).where("size(keys) > 0")
    found = stage(found.select("doc_id", F.explode("keys").alias("key")), "suspected-lines")
    repeated = found.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
    repeated = stage(repeated.where(F.col("n") >= min_documents), "repeated-lines")

    frequent = F.col("n") * FREQUENT >= F.lit(found.count())
    often = F.broadcast(repeated.where(frequent).select("key", "last"))
    rest = found.join(often, "key", "left_anti").join(repeated.where(~frequent).select("key", "last"), "key")
    lost = found.join(often, "key").unionByName(rest).where("doc_id != last")
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("__dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) for each row of ``docs(doc_id, text)``.

    Lines are compared without outer white space and without regard to the case
    of A to Z. A line of at least ``MIN_CHARS`` characters that ``min_documents``
    documents have stays only in the one with the largest id, there as often as
    it stands. ``kept`` holds what stays. A null or empty text is one empty line.
    Rows that share an id are one document; rows without an id lose nothing and
    count for no line. Other columns are ignored; an empty table gives an empty
    one."""

    def cut(batch: pa.RecordBatch) -> list:
        totals, left, kept = [], [], []
        for text, gone in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            totals.append(len(lines))
            if gone:
                gone = set(gone)
                lines = [line for line in lines if line_key(line) not in gone]
            left.append(len(lines))
            kept.append(b"\n".join(lines).decode())
        return [totals, [n - m for n, m in zip(totals, left, strict=True)], kept]

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = found.join(_repeated_lines(docs, min_documents), "doc_id", "left")
    return add_columns(found, "n_lines long, n_dropped long, kept string", cut).select(
        "doc_id", "n_lines", "n_dropped", "kept"
    )
