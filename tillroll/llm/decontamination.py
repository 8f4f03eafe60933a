"""Benchmark decontamination: find and remove test items that got into the corpus.

The word windows of all benchmark items form a hash set that every task gets;
documents are scanned once, window by window, and a hit is confirmed word by
word. A set too large for one broadcast is dealt out over several, and the same
scan then looks into each.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, set_apart, utf8
from tillroll.llm.words import window_hashes, word_hashes

WINDOW = 10
# The most benchmark text sent to the tasks at once.
SET_BYTES = 32 << 20
# Documents that are benchmark text in more than this part are dropped whole.
MAX_LEAKED = 0.5
# A-Z in lower case; a space for every other ASCII character that is no digit or letter.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


class WindowSet:
    """Windows of items by length (short items are one shorter window) and hash."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        owners: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for item, text in items:
            words = normal_words(text)
            width = min(WINDOW, len(words))
            for i, code in enumerate(window_hashes(word_hashes(words), width).tolist() if words else []):
                owners[width][code][b" ".join(words[i : i + width])].add(item)
        self.owners = {width: {code: dict(found) for code, found in rows.items()} for width, rows in owners.items()}
        self.hashes = {width: np.sort(np.fromiter(rows, np.uint64, len(rows))) for width, rows in owners.items()}

    def find(self, words: list[bytes]) -> tuple[list[int], set]:
        """First and last-plus-one word of each window found, one behind the
        other, and the items they come from."""
        spans, items = [], set()
        hashes = word_hashes(words)
        for width, known in self.hashes.items():
            runs = window_hashes(hashes, width)
            near = known[np.minimum(np.searchsorted(known, runs), len(known) - 1)]
            for i in np.flatnonzero(near == runs).tolist():
                found = self.owners[width][int(runs[i])].get(b" ".join(words[i : i + width]))
                if found:
                    spans += [i, i + width]
                    items |= found
        return spans, items


def _hit_words(n: int, spans: list[int]) -> np.ndarray:
    hit = np.zeros(n, bool)
    for first, end in zip(spans[::2], spans[1::2], strict=True):
        hit[first:end] = True
    return hit


def find_leaks(docs: DataFrame, benchmark: DataFrame, set_bytes: int = SET_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows),
    ``leak_spans`` (first and end word of each window) and ``leak_items``.

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts have no
    words. Items without an id are found but not listed. Columns of ``docs``
    with the new names give way; without items nothing is hit."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // set_bytes) + 1
    found = docs.drop("leak_spans", "leak_items")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        known = docs.sparkSession.sparkContext.broadcast(WindowSet([(item, text.encode()) for item, text in rows]))
        found = _scan(found, known)
    return found


def _scan(docs: DataFrame, known) -> DataFrame:
    place = docs.columns.index("text")
    earlier = "leak_spans" in docs.columns

    def compute(batch: pa.RecordBatch) -> list:
        rows = range(batch.num_rows)
        spans = [list(x) for x in batch.column("leak_spans").to_pylist()] if earlier else [[] for _ in rows]
        items = [set(x) for x in batch.column("leak_items").to_pylist()] if earlier else [set() for _ in rows]
        totals, hits = [], []
        for i, text in enumerate(utf8(batch.column(place))):
            words = normal_words(text)
            more, owners = known.value.find(words)
            spans[i] += more
            items[i] |= owners - {None}
            totals.append(len(words))
            hits.append(int(_hit_words(len(words), spans[i]).sum()) if spans[i] else 0)
        return [totals, hits, spans, [sorted(x) for x in items]]

    return add_columns(docs, "n_words long, n_hit long, leak_spans array<int>, leak_items array<string>", compute)


def _without(text: bytes, spans: list[int]) -> bytes:
    places = [match.span() for match in _WORD.finditer(text)]
    hit = _hit_words(len(places), spans)
    kept, at = [], 0
    for i in np.flatnonzero(hit).tolist():
        first, end = places[i]
        if i and hit[i - 1]:
            at = end
            continue
        kept.append(text[at:first])
        at = end
    return b"".join([*kept, text[at:]])


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without benchmark text: the passages are cut out, and documents
    that are mostly benchmark text are dropped. Other rows stay as they are, null
    and empty texts among them; an empty table gives an empty one."""
    packed, columns = set_apart(docs)
    found = find_leaks(packed, benchmark).where(F.col("n_hit") <= MAX_LEAKED * F.col("n_words"))

    def compute(batch: pa.RecordBatch) -> list:
        return [[
            _without(text, spans).decode() if spans else None if text is None else text.decode()
            for text, spans in zip(utf8(batch.column("text")), batch.column("leak_spans").to_pylist(), strict=True)
        ]]

    return add_columns(found, "text string", compute).select(*columns)
