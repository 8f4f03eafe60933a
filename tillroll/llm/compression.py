"""Quality rules by compression: text that a compressor finds too easy or too hard.

Repeated lines, keyword lists and generated pages compress far better than
prose; encoded data and random characters compress far worse. How well prose
compresses depends on how much of it there is, so limits depend on the length.
They are learned from all texts of a table: most texts of a length have nearly
the same ratio, and what lies far from the middle is rejected. Lengths that few
texts have keep wide limits. A document is judged as a whole and in chunks of a
fixed size, so that a long repetitive part can't hide in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import add_columns, utf8
from tillroll.llm.words import window_hashes, word_hashes

CHUNK_BYTES = 2048
# Bytes of text from which a band holds; ratios of its size to its compressed
# size below and above which any text is rejected.
BANDS = (
    (0, 0.0, 3.0),
    (128, 0.9, 3.0),
    (256, 1.1, 3.0),
    (512, 1.3, 3.2),
    (1024, 1.4, 3.5),
    (4096, 1.45, 4.0),
    (16384, 1.5, 5.0),
)
# Ratios are counted in steps, for each half octave of sizes.
PER_OCTAVE = 2
SIZES = 32 * PER_OCTAVE
RATIO_STEP = 0.01
RATIOS = 1000
# The usual ratios of a size are known from this many texts on.
MIN_TEXTS = 50
# How far from the median a ratio may lie, in distances from the lowest tenth to
# the median. That side is free of repetitive text. The distance counts as this
# part of the median at least, as copies with small changes hardly differ.
SPREADS_BELOW, SPREADS_ABOVE = 3.0, 2.0
LEAST_SPREAD = 0.015
# The part of a document's chunks that may lie outside the limits.
ODD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEATED = 0.5
_SPACE = b"\t\n\v\f\r "
_SYMBOLS = b"#*$%&|<>"
_INNER_BYTES = bytes(range(0x80, 0xC0))  # of a UTF-8 character, all but the first


@dataclass
class Limits:
    """Lowest and highest ratio by size, learned at the middles of half octaves."""

    middles: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def fit(self, sizes: np.ndarray, packed: np.ndarray) -> np.ndarray:
        ratios = sizes / packed
        starts, low, high = np.array(BANDS).T
        band = np.searchsorted(starts, sizes, "right") - 1
        fits = (low[band] <= ratios) & (ratios <= high[band])
        if len(self.middles):
            at = PER_OCTAVE * np.log2(sizes)
            known = (at >= self.middles[0] - 0.5) & (at <= self.middles[-1] + 0.5)
            usual = (np.interp(at, self.middles, self.low) <= ratios) & (ratios <= np.interp(at, self.middles, self.high))
            fits &= usual | ~known
        return fits


WIDE = Limits(*np.empty((3, 0)))


def _packed_sizes(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and compressed sizes of the whole text and then of its chunks."""
    last = max(1, len(data) // CHUNK_BYTES)  # a short rest belongs to the chunk before it
    ends = [i * CHUNK_BYTES for i in range(last)] + [len(data)]
    parts = [data] + ([data[a:b] for a, b in zip(ends, ends[1:], strict=False)] if last > 1 else [])
    return np.array([len(x) for x in parts]), np.array([len(compressor.compress(x)) for x in parts])


def learn_limits(docs: DataFrame) -> tuple[Limits, Limits]:
    """Limits for whole texts and for chunks, from the ratios of all ``docs(text)``.

    Equal texts count once. Only counts reach the driver, in a table of fixed size."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            found = {}
            for data in filter(None, utf8(batch.column(0))):
                name = xxh3_64_intdigest(data) - (1 << 63)
                if name not in found:
                    sizes, packed = _packed_sizes(data, compressor)
                    cells = (PER_OCTAVE * np.log2(sizes)).astype(np.int32) * RATIOS
                    cells += np.minimum(sizes / packed / RATIO_STEP, RATIOS - 1).astype(np.int32)
                    cells[1:] += SIZES * RATIOS
                    found[name] = cells.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], names=["name", "cells"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SIZES * RATIOS, np.int64)
        for batch in batches:
            np.add.at(total, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    texts = docs.select("text").mapInArrow(measure, "name long, cells binary").distinct()
    rows = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * SIZES * RATIOS, np.int64)
    counts[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    whole, chunks = counts.reshape(2, SIZES, RATIOS)
    return _limits(whole), _limits(chunks)


def _limits(counts: np.ndarray) -> Limits:
    """Limits from how many texts of each size have each ratio."""
    found = np.flatnonzero(counts.sum(1) >= MIN_TEXTS)
    if not len(found):
        return WIDE
    parts = np.cumsum(counts[found], 1) / counts[found].sum(1, keepdims=True)
    tenth, median = (((parts >= part).argmax(1) + 0.5) * RATIO_STEP for part in (0.1, 0.5))
    spread = np.maximum(median - tenth, LEAST_SPREAD * median)
    return Limits(found + 0.5, median - SPREADS_BELOW * spread, median + SPREADS_ABOVE * spread)


def compression_verdict(
    data: bytes, compressor: zstandard.ZstdCompressor, limits: tuple[Limits, Limits] = (WIDE, WIDE)
) -> tuple[float, float, bool]:
    """(ratio of the whole text, part of its chunks outside the limits, kept)."""
    if not data:
        return 0.0, 0.0, False
    sizes, packed = _packed_sizes(data, compressor)
    odd = float((~limits[1].fit(sizes[1:], packed[1:])).mean()) if len(sizes) > 1 else 0.0
    return float(sizes[0] / packed[0]), odd, bool(limits[0].fit(sizes[:1], packed[:1])[0]) and odd <= ODD_CHUNKS


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word runs that the text has twice or more."""
    runs = window_hashes(word_hashes(words), 3)
    if not len(runs):
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(words), bool)
    for place in range(3):
        inside[place : place + len(again)] |= again
    return int(inside.sum())


def quality_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with what the rules measure and decide.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that
    came before), ``n_repeat_words``, ``ratio``, ``odd_chunks``, ``base_failed``
    (too few words, or mostly repeated ones) and ``kept``. Columns of ``docs``
    with these names give way. A null text counts as an empty one, which is not
    kept; an empty table gives an empty one. ``docs`` is read twice: first for
    the limits."""
    place = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(learn_limits(docs))

    def compute(batch: pa.RecordBatch) -> list:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = []
        for text in utf8(batch.column(place)):
            data = text or b""
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.strip()]
            repeated = repeated_words(words)
            failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
            ratio, odd, fits = compression_verdict(data, compressor, sent.value)
            rows.append((
                len(words),
                len(data.translate(None, _SPACE + _INNER_BYTES)),
                len(data) - len(data.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated, ratio, odd, failed, fits and not failed,
            ))
        return list(zip(*rows, strict=True)) or [[]] * 9

    return add_columns(
        docs,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ratio double, odd_chunks double, base_failed boolean, kept boolean",
        compute,
    )
