"""Near duplicates: all pairs of texts whose word shingles overlap enough.

The join is exact. A text is the set of its distinct five-word shingles, and
two texts are linked when their sets have a Jaccard similarity of at least
``SIMILARITY``.

* Each shingle flips one bit of a wide, sparse bit sketch of its text. The
  number of bits in which two sketches differ is never more than the number of
  shingles that only one text has, and similar texts of ``a`` and ``b``
  shingles have at most ``(a + b)(1 - s) / (1 + s)`` of those.
* A sketch is cut into blocks, as many as the texts of its size band have
  shingles. If two sketches differ in at most ``d`` bits, at most ``d`` blocks
  of either have no equal in the other. So among the first ``d + 1`` non-empty
  blocks of each, in any common order, there is one that both have. Only these
  are joined. The order puts rare blocks first, so a passage that many texts
  share does not bring them together.
* A very short text may have no more than ``d`` blocks that aren't empty, and the
  difference may touch them all. Such texts are also joined by single shingles.
* Texts that share a block are first compared with one of them, its hub, and
  those links give groups. Then only texts of different groups that still share
  a block are compared, so a group of copies makes no pairs within itself. They
  are compared many at a time, and only pairs that may be similar become rows.
* Sizes and whole sketches rule out most pairs before any text is fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillroll.llm.batches import add_columns, stage, utf8
from tillroll.llm.components import components
from tillroll.llm.sharing import join_edges, shared_keys
from tillroll.llm.words import mix, shingles, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
# Shingles are counted in this many cells to tell rare from common ones.
CELLS = 1 << 16
# Candidates are compared by sketches of this size, this many texts with as many.
SHORT_BYTES = 512
BLOCK_TEXTS = 1024
# Texts, or pairs of them, that a task unpacks at once.
HELD_TEXTS = 4096
HELD_PAIRS = 500
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; none without words."""
    return shingles(word_hashes((text or b"").translate(_LOWER).split()), SHINGLE_WORDS)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(48)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles of each cell occur in all texts: a table of fixed
    size, so it can be sent to every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                np.add.at(total, _cells(shingle_set(text)), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    rows = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def block_keys(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of the sketch blocks by which a text's partners can be found."""
    size = len(found)
    if not size:
        return np.empty(0, np.uint64)
    largest = int(size / SIMILARITY)
    apart = int((size + largest) * (1 - SIMILARITY) / (1 + SIMILARITY))
    rarity = counts[_cells(found)]
    band = size.bit_length() - 1
    # A text just above the lower end of its band may have a partner below it.
    bands = [band] if band == 0 or size * SIMILARITY >= 1 << band else [band, band - 1]
    keys = []
    for bits in bands:
        block = found >> np.uint64(64 - bits) if bits else np.zeros(size, np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        # Flipping a bit changes the block's code by the code of that bit.
        codes = np.bitwise_xor.reduceat(mix(found), starts) ^ np.uint64(bits << 58)
        if len(codes) > apart + 1:
            rare = np.minimum.reduceat(rarity, starts)
            most = np.partition(rare, apart)[apart]
            first = codes[rare < most]  # all of these, and of the equally rare ones the lowest codes
            codes = np.concatenate([first, np.sort(codes[rare == most])[: apart + 1 - len(first)]])
        elif len(codes) <= apart:  # then a similar text without an equal block has as few
            codes = np.union1d(codes, mix(found) ^ np.uint64(bits << 58))
        keys.append(codes)
    return np.concatenate(keys)


def parity_bits(found: np.ndarray) -> np.ndarray:
    """The sketch itself, with two to four bits for each shingle of the text."""
    width = max(6, len(found).bit_length() + 1)
    return np.bincount((found >> np.uint64(64 - width)).astype(np.int64), minlength=1 << width).astype(np.uint8) & 1


def too_far_apart(sizes: tuple[int, int], sketches: tuple[bytes, bytes]) -> bool:
    """Whether two sketches alone show that their texts are not similar."""
    one, other = sorted((np.unpackbits(np.frombuffer(x, np.uint8)) for x in sketches), key=len)
    while len(other) > len(one):  # two bits side by side make one of the shorter sketch
        other = other[::2] ^ other[1::2]
    return np.count_nonzero(one != other) * (1 + SIMILARITY) > sum(sizes) * (1 - SIMILARITY)


def _sketch(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, twin, keys, bits) for each row. Of equal sets in a
    batch only the one with the smallest id, the others' ``twin``, has keys and
    bits."""
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def compute(batch: pa.RecordBatch) -> list:
        ids = batch.column(0).to_pylist()
        sizes, names, sets = [], [], {}
        for doc_id, text in zip(ids, utf8(batch.column(1)), strict=True):
            found = shingle_set(text)
            name = xxh3_128_digest(found.tobytes())
            sizes.append(len(found))
            names.append(name)
            if doc_id is not None and len(found) and (name not in sets or doc_id < sets[name][0]):
                sets[name] = (doc_id, *(
                    sets[name][1:] if name in sets
                    else (block_keys(found, sent.value).view(np.int64), np.packbits(parity_bits(found)).tobytes())
                ))
        twins = [sets[name][0] if size and doc_id is not None else doc_id for doc_id, name, size in zip(ids, names, sizes, strict=True)]
        given, keys, bits = set(), [], []
        for doc_id, twin, name, size in zip(ids, twins, names, sizes, strict=True):
            first = size and doc_id is not None and doc_id == twin and name not in given
            given |= {name} if first else set()
            keys.append(sets[name][1] if first else None)
            bits.append(sets[name][2] if first else None)
        return [sizes, twins, keys, bits]

    return add_columns(docs, "n_shingles long, twin long, keys array<long>, bits binary", compute).select(
        "doc_id", "n_shingles", "twin", "keys", "bits"
    )


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs(u, v)`` that may be similar by their sizes and sketches."""
    for side in ("u", "v"):
        own = nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))
        pairs = pairs.join(own, side)

    def compute(batch: pa.RecordBatch) -> list:
        columns = [batch.column(name).to_pylist() for name in ("n_u", "n_v", "bits_u", "bits_v")]
        return [[not too_far_apart((a, b), (x, y)) for a, b, x, y in zip(*columns, strict=True)]]

    near = pairs.where(_sizes_fit("n_u", "n_v"))
    return add_columns(near, "close boolean", compute).where("close").select("u", "v").distinct()


def _sizes_fit(one: str, other: str) -> Column:
    part, whole = SIMILARITY.as_integer_ratio()
    return F.least(one, other) * whole >= F.greatest(one, other) * part


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs(u, v)`` whose texts are similar enough, by their whole sets."""
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    both = pairs.join(texts.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v")), "v")
    both = both.join(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u")), "u")

    def compute(batch: pa.RecordBatch) -> list:
        known: dict[int, np.ndarray] = {}
        out = []
        for start in range(0, batch.num_rows, HELD_PAIRS):
            part = batch.slice(start, HELD_PAIRS)
            for u, one, other in zip(part.column(0).to_pylist(), utf8(part.column(1)), utf8(part.column(2)), strict=True):
                if u not in known:
                    known = {u: shingle_set(one)}  # neighbouring rows mostly share u
                a, b = known[u], shingle_set(other)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                out.append(bool(shared) and shared >= SIMILARITY * (len(a) + len(b) - shared))
        return [out]

    checked = add_columns(both.select("u", "text_u", "text_v", "v"), "linked boolean", compute)
    return checked.where("linked").select("u", "v").distinct()


def _between_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of keys under which different groups meet, with their group."""
    groups = stage(components(links), "groups")
    placed = members.join(groups, "node", "left").select(
        "key", "node", "n", "hub", F.coalesce("component", "node").alias("component")
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    return stage(placed.join(mixed.where("a < b").select("key"), "key", "left_semi"), "between-groups")


def _folded(bits: bytes, size: int) -> bytes:
    """A sketch of ``size`` bytes at most: neighbouring bits become one. Two
    folded sketches never differ in more bits than the whole ones."""
    if len(bits) <= size:
        return bits
    wide = np.unpackbits(np.frombuffer(bits, np.uint8)).reshape(8 * size, -1)
    return np.packbits(np.bitwise_xor.reduce(wide, axis=1)).tobytes()


def _met_in_blocks(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of texts (u, v) that share a key, lie in different groups and may
    be similar by their sizes and folded sketches.

    The texts of a key are dealt into blocks of about ``BLOCK_TEXTS``, and each
    two blocks meet in one row. Pairs that the sketches rule out are never rows,
    however many texts come close to each other without being similar."""
    short = add_columns(
        nodes.select("node", "bits"),
        "sketch binary",
        lambda batch: [[_folded(x, SHORT_BYTES) for x in batch.column("bits").to_pylist()]],
    )
    texts = placed.where("node != hub").select("key", "node", "n", "component")
    blocks = texts.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"), F.count("*").alias("texts"))
    texts = texts.join(blocks.where("texts > 1"), "key").join(short.select("node", "sketch"), "node")
    texts = texts.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    texts = texts.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = texts.groupBy("key", F.least("own", "met").alias("one"), F.greatest("own", "met").alias("other")).agg(
        F.collect_list(F.struct("node", "n", "component", "own", "sketch")).alias("texts")
    )
    cells = cells.where("size(texts) > 1").select("texts", (F.col("one") == F.col("other")).alias("within"))
    return cells.mapInArrow(_compare_cells, "u long, v long").distinct()


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``HELD_TEXTS`` texts, one row at least."""
    for batch in batches:
        texts = np.cumsum(batch.column("texts").value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = texts[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(texts, done + HELD_TEXTS, "right")))
            yield batch.slice(start, end - start)
            start = end


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each row's texts that may be similar. Rows with about
    ``HELD_TEXTS`` texts are compared at once: every text with the next one, the
    one after it ..."""
    part, whole = SIMILARITY.as_integer_ratio()
    for batch in _dealt(batches):
        lists = batch.column("texts")
        texts = lists.flatten()
        node, n, component, own = (texts.field(i).to_numpy(zero_copy_only=False) for i in range(4))
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        cell = np.repeat(np.arange(len(sizes)), sizes)
        within = batch.column("within").to_numpy(zero_copy_only=False)[cell]
        sketches = texts.field(4).to_pylist()
        width = np.fromiter(map(len, sketches), np.int64, len(sketches))
        # For each width, the sketches that have it and the next wider ones, folded.
        tables, place = {}, {}
        for w in np.unique(width).tolist():
            rows = np.flatnonzero((width == w) | (width == 2 * w))
            tables[w] = np.frombuffer(b"".join(_folded(sketches[i], w) for i in rows.tolist()), np.uint8).reshape(-1, w)
            place[w] = np.zeros(len(width), np.int64)
            place[w][rows] = np.arange(len(rows))
        ends = np.cumsum(sizes)[cell]
        left = np.arange(len(cell))
        for step in range(1, int(sizes.max(initial=0))):
            left = left[left + step < ends[left]]
            a, b = left, left + step
            fit = (component[a] != component[b]) & (within[a] | (own[a] != own[b]))
            fit &= np.minimum(n[a], n[b]) * whole >= np.maximum(n[a], n[b]) * part
            a, b = a[fit], b[fit]
            narrow = np.minimum(width[a], width[b])
            for w in np.unique(narrow).tolist():
                u, v = a[narrow == w], b[narrow == w]
                differ = np.bitwise_count(tables[w][place[w][u]] ^ tables[w][place[w][v]]).sum(1, dtype=np.int64)
                near = differ * (whole + part) <= (n[u] + n[v]) * (whole - part)
                u, v = node[u[near]], node[v[near]]
                if len(u):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(u, v)), pa.array(np.maximum(u, v))], names=["u", "v"]
                    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    without words have no shingles and no links. Rows that share an id count as
    one node. A row without an id has a null ``component_id``. Other columns are
    ignored, and an empty table gives an empty one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(_sketch(docs, shingle_counts(docs)), "sketches")
    keyed = sketches.where("keys is not null").select(
        F.explode("keys").alias("key"), F.col("doc_id").alias("node"), F.lit(False).alias("mark")
    )
    meeting = stage(join_edges(stage(shared_keys(keyed), "runs")), "meeting")

    # A text whose blocks nearly all have partners is the likely origin of its
    # group. It becomes the hub of its keys, and copies that are not similar to
    # each other still come together through it.
    nodes = sketches.where("keys is not null").select(
        F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.size("keys").alias("sent"), "bits"
    )
    central = meeting.groupBy("node").agg(F.count("*").alias("met")).join(nodes, "node").select(
        "node", "n", (F.col("met") / F.col("sent")).alias("shared")
    )
    members = stage(meeting.select("key", "node").distinct().join(central, "node"), "members")
    hubs = members.groupBy("key").agg(F.max(F.struct("shared", -F.col("node"))).alias("top"))
    hubs = hubs.select("key", (-F.col("top.col2")).alias("hub"))
    members = stage(members.join(hubs, "key").select("key", "node", "n", "hub"), "hubs")
    first = members.where("node != hub").select(F.least("node", "hub").alias("u"), F.greatest("node", "hub").alias("v"))
    links = stage(_linked(_close(first.distinct(), nodes), docs), "hub-links")
    placed = _between_groups(members, links)

    # Whatever still meets under a key and is in different groups.
    rest = stage(_met_in_blocks(placed, nodes), "rest")
    more = stage(_linked(stage(_close(rest, nodes), "close"), docs), "more-links")

    twins = sketches.where("twin != doc_id").select(F.col("twin").alias("u"), F.col("doc_id").alias("v"))
    found = components(links.unionByName(more).unionByName(twins))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
