"""Packing: token pieces of documents laid into training sequences.

Documents are tokenized once. What fills whole sequences is cut off first, and
the rests are packed by their lengths alone: a table of at most ``WINDOW``
counts, whatever the size of the corpus.

* Short combinations of lengths that fill a sequence exactly are listed, and
  non-negative least squares finds how often to use each so that together they
  use up the counts.
* These numbers are rounded, and a greedy pass lays what is left, longest first.
* Pieces of equal length are interchangeable, so each is numbered among its
  equals and looks its place up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.batches import add_columns, stage, utf8

WINDOW = 2048
END = 1  # the id behind each document
CACHED_WORDS = 150_000
# Marks behind an ASCII letter or digit; an apostrophe may belong to the word.
_MARKS = re.compile(rb"(?<=[a-z0-9])[!-&(-/:-@\[-`{-~]+")
_tokenizers: dict[str, tuple[Tokenizer, dict[bytes, bytes]]] = {}


def _words(text: bytes) -> list[bytes]:
    """Parts that the tokenizer treats one by one: it cuts at white space and
    between a letter or digit and a mark, and has no upper case."""
    text = text.lower()
    return (text if b"<|" in text else _MARKS.sub(rb" \g<0>", text)).split()  # <|...|> may be one token


def _tokenized(words: list[bytes], tokenizer: Tokenizer) -> dict[bytes, bytes]:
    """The ids of each word. They go through the tokenizer as lists with a bar
    between two words, which costs less than a call for each."""
    alone = [[word] for word in words if b"|" in word]
    plain = [word for word in words if b"|" not in word]
    lists = alone + [plain[i : i + 500] for i in range(0, len(plain), 500)]
    bar = tokenizer.encode("|", add_special_tokens=False).ids[0]
    known = {}
    texts = [b" | ".join(each).decode() for each in lists]
    for each, found in zip(lists, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        ids = np.array(found.ids, "<u4")
        data = ids.tobytes()
        bars = np.flatnonzero(ids == bar).tolist() if len(each) > 1 else []
        for word, first, end in zip(each, [-1, *bars], [*bars, len(ids)], strict=True):
            known[word] = data[4 * first + 4 : 4 * end]
    return known


def token_bytes(text: bytes, path: str) -> bytes:
    """The text's ids and the end id, four bytes each. Each distinct word is
    tokenized once, as most words of a text are common ones."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        _tokenizers[path] = (Tokenizer.from_file(path), {})
    tokenizer, known = _tokenizers[path]
    words = _words(text)
    if new := list(set(words).difference(known)):
        if len(known) > CACHED_WORDS:
            known.clear()
            new = list(set(words))
        known.update(_tokenized(new, tokenizer))
    return b"".join(map(known.__getitem__, words)) + END.to_bytes(4, "little")


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids cut
    into whole sequences and a rest, with a checksum of each piece's ids."""

    def compute(batch: pa.RecordBatch) -> list:
        totals, sums = [], []
        for text in utf8(batch.column(1)):
            ids = memoryview(token_bytes(text or b"", tokenizer))
            totals.append(len(ids) // 4)
            sums.append([zlib.crc32(ids[i : i + 4 * WINDOW]) for i in range(0, len(ids), 4 * WINDOW)])
        return [totals, sums]

    found = add_columns(docs.select("doc_id", "text"), "doc_tokens long, sums array<long>", compute)
    found = found.select("doc_id", "doc_tokens", F.posexplode("sums").alias("i", "ids_crc32"))
    start = F.col("i").cast("long") * WINDOW
    return found.select(
        "doc_id", start.alias("start"), F.least(F.lit(WINDOW), F.col("doc_tokens") - start).alias("length"),
        "ids_crc32", "doc_tokens",
    )


def _combinations(counts: np.ndarray) -> np.ndarray:
    """Up to four lengths that fill a sequence: a length with its complement,
    or with two or three nearly equal ones. Zeros stand for no piece."""
    found = set()
    for length in np.flatnonzero(counts).tolist():
        rest = WINDOW - length
        for parts in (1, 2, 3):
            row = [length] + [(rest + i) // parts for i in range(parts)]
            if all(row) and counts[row].all():
                found.add(tuple(sorted(row, reverse=True) + [0] * (3 - parts)))
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def _solve(rows: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: how often to use
    each combination so that lengths are used as often as they occur."""
    target = counts.astype(float)
    target[0] = 0
    times = np.full(len(rows), target.sum() / max(1, np.count_nonzero(rows)))
    wanted = target[rows].sum(1)
    for _ in range(steps):
        used = np.bincount(rows.ravel(), np.repeat(times, rows.shape[1]), len(target))
        used[0] = 0
        times *= wanted / np.maximum(used[rows].sum(1), 1e-9)
    return times


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence's pieces, number of such sequences) for pieces of
    which ``counts[length]`` have each length. Uses every piece once."""
    left = counts.copy()
    made = [((WINDOW,), int(left[WINDOW]))] if left[WINDOW] else []
    left[WINDOW] = 0
    rows = _combinations(left)
    times = np.rint(_solve(rows, left)).astype(np.int64) if len(rows) else []
    for k in np.argsort(-np.asarray(times), kind="stable").tolist():
        row = [x for x in rows[k].tolist() if x]
        n = min([int(times[k])] + [int(left[x]) // row.count(x) for x in row])
        if n > 0:
            made.append((tuple(row), n))
            np.subtract.at(left, row, n)
    while len(lengths := np.flatnonzero(left)):
        row, room = [], WINDOW
        for x in lengths[::-1].tolist():
            n = min(room // x, int(left[x]))
            row += [x] * n
            room -= n * x
        n = min(int(left[x]) // row.count(x) for x in set(row))
        made.append((tuple(row), n))
        np.subtract.at(left, row, n)
    return made


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` with ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine. A null
    or empty text has only the end id. Ids may be null or repeated. Other
    columns are ignored, and an empty table gives an empty one."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stage(token_pieces(docs, tokenizer), "pieces")
    # Pieces of one length are numbered bucket by bucket: a common length is no hot key.
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stage(sizes.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = np.zeros(WINDOW + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    # For each length, from which number on its pieces go where.
    slots, sequence, numbered = [], 0, np.zeros(WINDOW + 1, np.int64)
    for row, n in plan(counts):
        offset = 0
        for length in row:
            slots.append((length, int(numbered[length]), sequence, offset))
            numbered[length] += n
            offset += length
        sequence += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    sent = spark.sparkContext.broadcast(slots)

    def place(batch: pa.RecordBatch) -> list:
        table = sent.value
        length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        order = np.int64(1) << np.int64(50)
        at = np.searchsorted(table[:, 0] * order + table[:, 1], length * order + number, "right") - 1
        return [table[at, 2] + number - table[at, 1], table[at, 3]]

    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    numbered = pieces.withColumn("rank", F.row_number().over(within)).join(sizes.drop("n"), ["length", "bucket"])
    numbered = numbered.withColumn("number", F.col("first") + F.col("rank") - 1)
    return add_columns(numbered, "sequence_id long, offset long", place).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
