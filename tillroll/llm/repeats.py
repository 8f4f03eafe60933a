"""Repeated passages: runs of words that an earlier document has too.

A window of ``WINDOW`` consecutive words is a repeat if the same words also
start somewhere in a document with a smaller id. Every word that such a window
covers is taken out, which removes maximal exact repeats.

* Every document is cut into reference blocks of half a window, one behind the
  other, so each window holds a whole block of its document. The blocks are the
  index, and every rolling run of that length, in all documents, probes it.
* Blocks and probes meet under their smallest ``ANCHOR``-word run. Equal runs
  have the same one, and neighbouring probes mostly share theirs, so a document
  sends about a tenth as many keys as it has words.
* Around the hits, whole windows are compared by their hashes, and the
  overlapping windows that do repeat grow together into maximal repeats.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import add_columns, stage, utf8
from tillroll.llm.sharing import join_edges, shared_keys
from tillroll.llm.words import window_hashes, word_hashes

WINDOW = 50
BLOCK = WINDOW // 2
ANCHOR = 8
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values) - width + 1
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def block_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of the run of ``BLOCK`` words that starts at each word."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    return _smallest(window_hashes(words, ANCHOR), BLOCK - ANCHOR + 1).view(np.int64)


def _near_hits(words: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Hashes of the windows that hold a run whose anchor is among ``hits``."""
    hit = np.concatenate([[0], np.cumsum(np.isin(block_anchors(words), hits))])
    runs = WINDOW - BLOCK + 1
    return np.unique(window_hashes(words, WINDOW)[hit[runs:] > hit[:-runs]]).view(np.int64)


def _covered(words: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Which words the windows with the hashes ``repeats`` cover."""
    starts = np.isin(window_hashes(words, WINDOW).view(np.int64), repeats)
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(starts)] += starts
    change[WINDOW : WINDOW + len(starts)] -= starts
    return np.cumsum(change[:-1]) > 0


def _by_document(found: DataFrame, name: str) -> DataFrame:
    """The keys found for each document, as one array: no more than its words."""
    return found.groupBy(F.col("node").alias("doc_id")).agg(F.collect_set("key").alias(name))


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, __repeats): for each document the hashes of its windows that a
    document with a smaller id has too."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def anchors(batch: pa.RecordBatch) -> list:
        probes, blocks = [], []
        for text in utf8(batch.column(1)):
            found = block_anchors(word_hashes((text or b"").split()))
            blocks.append(np.unique(found[::BLOCK]))
            probes.append(np.setdiff1d(found, blocks[-1]))
        return [probes, blocks]

    sent = stage(
        add_columns(docs.where("doc_id is not null"), "probes array<long>, blocks array<long>", anchors)
        .select("doc_id", "probes", "blocks"), "anchors"
    )
    keyed = sent.select(F.explode("probes").alias("key"), F.col("doc_id").alias("node"), F.lit(False).alias("mark"))
    keyed = keyed.unionByName(
        sent.select(F.explode("blocks").alias("key"), F.col("doc_id").alias("node"), F.lit(True).alias("mark"))
    )
    met = stage(join_edges(stage(shared_keys(keyed), "anchor-runs")), "anchors-met")
    index = met.where("mark").groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    hits = stage(_by_document(met.join(index, "key").where("a != node or b != node"), "hits"), "hits")

    def windows(batch: pa.RecordBatch) -> list:
        return [[
            None if hit is None else _near_hits(word_hashes((text or b"").split()), np.array(hit, np.int64))
            for text, hit in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True)
        ]]

    near = stage(
        add_columns(docs.join(hits, "doc_id", "left"), "windows array<long>", windows)
        .where("windows is not null").select("doc_id", "windows"), "windows"
    )
    keyed = near.select(F.explode("windows").alias("key"), F.col("doc_id").alias("node"), F.lit(False).alias("mark"))
    repeats = join_edges(stage(shared_keys(keyed), "window-runs")).where("hub < node")

    return _by_document(repeats, "__repeats")


def _kept_words(words: list[bytes], found: pa.Scalar) -> np.ndarray:
    if not found.is_valid:
        return np.ones(len(words), bool)
    return ~_covered(word_hashes(words), found.values.to_numpy())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs(doc_id, text)``.

    ``kept`` holds the words that stay, joined by single spaces. A null or
    empty text has no words and gives an empty one. Rows without an id lose
    nothing and take nothing from others; rows that share an id don't take from
    each other. Other columns are ignored; an empty table gives an empty one."""

    def cut(batch: pa.RecordBatch) -> list:
        totals, left, kept = [], [], []
        for text, found in zip(utf8(batch.column(1)), batch.column(2), strict=True):
            words = (text or b"").split()
            stay = _kept_words(words, found)
            totals.append(len(words))
            left.append(int(stay.sum()))
            kept.append(b" ".join(itertools.compress(words, stay.tolist())).decode())
        return [totals, [n - m for n, m in zip(totals, left, strict=True)], kept]

    found = docs.select("doc_id", "text").join(_repeated_windows(docs), "doc_id", "left")
    return add_columns(found, "n_words long, n_removed long, kept string", cut).select(
        "doc_id", "n_words", "n_removed", "kept"
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``. What stays keeps
    its white space; documents of which no word is left are dropped, and all
    others stay. Ids and odd texts count as in :func:`remove_repeats`."""
    columns = docs.columns
    found = docs.join(_repeated_windows(docs), "doc_id", "left").select(*columns, "__repeats")
    place = columns.index("text")

    def cut(batch: pa.RecordBatch) -> list:
        texts, gone = [], []
        for text, found in zip(utf8(batch.column(place)), batch.column("__repeats"), strict=True):
            if found.is_valid:
                spans = [match.span() for match in _WORD.finditer(text)]
                stay = _kept_words([text[a:b] for a, b in spans], found)
                # A word goes together with the white space behind it.
                ends = [a for a, _ in spans[1:]] + [len(text)]
                parts = [text[a:b] for (a, _), b, keep in zip(spans, ends, stay.tolist(), strict=True) if keep]
                text = b"".join([text[: spans[0][0]], *parts])
                gone.append(not parts)
            else:
                gone.append(False)
            texts.append(None if text is None else text.decode())
        return [texts, gone]

    return add_columns(found, "text string, __gone boolean", cut).where("not __gone").select(*columns)
