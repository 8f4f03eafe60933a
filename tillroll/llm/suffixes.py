"""A suffix array over many texts: which of their parts do other texts have too?

Suffixes are cut after some words and written so that their bytes are in order as
their words are. Spark sorts them by ranges. The longest beginning that a suffix
shares with another text is the one it shares with the nearest suffix of another
text before or behind it, so each task measures its own neighbours. Only next to a
range's ends the nearest one may lie in another task. These ends, four rows of each
task at most, are sent to all and compared once more.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import stage

_FOUND = "suffix binary, node long, length int, edge boolean"


def _matrix(group: int, codes: np.ndarray, words: int) -> np.ndarray:
    """One row of bytes for each word but the last, which is the text's end mark."""
    padded = np.concatenate([codes, np.zeros(words, np.uint32)]).astype(">u4")
    windows = np.lib.stride_tricks.sliding_window_view(padded, words)[: len(codes) - 1]
    heads = np.full((len(windows), 1), group, ">i8").view(np.uint8).reshape(-1, 8)
    return np.hstack([heads, np.ascontiguousarray(windows).view(np.uint8).reshape(-1, 4 * words)])


def page_suffixes(group: int, codes: np.ndarray, words: int) -> list[bytes]:
    """The suffix that begins at each word of a text, cut after ``words`` words."""
    return [row.tobytes() for row in _matrix(group, codes, words)]


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the rows of ``a`` and ``b`` have in common at their beginning;
    none if their groups differ."""
    same = a == b
    length = np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))
    return np.maximum(length - 8, 0) // 4


def _measure(least: int, width: int):
    """The function that measures a task's sorted rows. Rows of one text that follow
    each other are held until another text's row comes, a text's words at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the last row of the text before the held ones
        held, held_node = np.zeros((0, width), np.uint8), np.zeros(0, np.int64)
        first_runs = 0  # how many runs of rows of one text are done

        def give(rows, node, length, edge):
            columns = [_binary(rows), pa.array(node), pa.array(length.astype(np.int32)), pa.array(edge)]
            return pa.RecordBatch.from_arrays(columns, names=["suffix", "node", "length", "edge"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, _rows(batch.column(0), width)])
            node = np.concatenate([held_node, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            done = starts[-1]
            if done:
                sizes = np.diff(starts)
                behind = np.repeat(starts[1:], sizes)
                length = _common(rows[:done], rows[behind])
                ahead = np.repeat(starts[:-1] - 1, sizes)
                other = rows[np.maximum(ahead, 0)]
                if before is not None:
                    other[: sizes[0]] = before
                length = np.maximum(length, np.where((ahead < 0) & (before is None), 0, _common(rows[:done], other)))
                edge = np.zeros(done, bool)
                keep = length >= least
                if first_runs == 0:
                    edge[0], keep[: sizes[0]] = True, True
                if first_runs < 2 and len(sizes) > 1 - first_runs:
                    edge[starts[1 - first_runs]] = True
                first_runs += len(sizes)
                keep |= edge
                before, before_node = rows[done - 1].copy(), node[done - 1]
                yield give(rows[:done][keep], node[:done][keep], length[keep], edge[keep])
            held, held_node = rows[done:], node[done:]
        if len(held):
            length = np.zeros(len(held), int)
            edge = np.zeros(len(held), bool)
            edge[[0, -1]] = True
            if before is not None:
                length = _common(held, np.broadcast_to(before, held.shape))
                yield give(before[None], np.array([before_node]), np.zeros(1, int), np.array([True]))
            yield give(held, held_node, length, edge)

    return run


def common_beginnings(texts: DataFrame, words: int, least: int) -> DataFrame:
    """(node, repeats) of ``texts(host, node, codes)``: the suffixes of each text,
    cut after ``words`` words, that begin with ``least`` words or more of another
    text of its host, as (suffix, length). ``codes`` has a number for each word and
    one that no other text has at the end, which may also part it inside. Each node
    has one row. ``texts`` is read twice, so stage it first."""
    width = 8 + 4 * words

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, node, codes in zip(*(batch.column(i) for i in range(3)), strict=True):
                codes = codes.values.to_numpy().view(np.uint32)
                rows = _matrix(host.as_py(), codes, words)[codes[:-1] != codes[-1]]
                for at in range(0, len(rows), 100_000):
                    part = rows[at : at + 100_000]
                    yield pa.RecordBatch.from_arrays(
                        [_binary(part), pa.array(np.full(len(part), node.as_py()))], names=["suffix", "node"]
                    )

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = texts.select("host", "node", "codes").mapInArrow(expand, "suffix binary, node long")
    dealt = suffixes.repartitionByRange(parts, "suffix", "node").sortWithinPartitions("suffix", "node")
    found = stage(dealt.mapInArrow(_measure(least, width), _FOUND), "repeats")

    ends = found.where("edge").select("suffix", "node").distinct().orderBy("suffix", "node").collect()
    end_rows = _rows(pa.array([bytes(r.suffix) for r in ends], pa.binary()), width)
    end_node = np.array([r.node for r in ends], np.int64)
    end_names = [bytes(r.suffix) for r in ends]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, node = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            length = batch.column(2).to_numpy().copy()
            for i, (name, own) in enumerate(zip(names, node, strict=True)):
                if length[i] == words:
                    continue
                place = bisect_left(end_names, name)
                for step, at in ((-1, place - 1), (1, place)):
                    while 0 <= at < len(end_names) and end_node[at] == own:
                        at += step
                    if 0 <= at < len(end_names):
                        row = np.frombuffer(name, np.uint8)[None]
                        length[i] = max(length[i], _common(row, end_rows[at][None])[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(length)], names=["suffix", "node", "length"])

    measured = found.select("suffix", "node", "length").mapInArrow(compare, "suffix binary, node long, length int")
    longest = measured.where(F.col("length") >= least).groupBy("node", "suffix").agg(F.max("length").alias("length"))
    return longest.groupBy("node").agg(F.collect_list(F.struct("suffix", "length")).alias("repeats"))
