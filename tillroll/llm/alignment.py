"""Aligned tokens: which tokens of two tokenizers cover the same bytes of a text.

Where a token of each tokenizer ends at the same byte, both have read the same
text. These places cut a document into groups, and each token of one tokenizer
is linked with those of the other in its group. How many documents hold a pair
of ids linked tells which ids stand for each other.

* The token ends of both tokenizers, over all documents of a batch, are two
  sorted lists. To find the common ends, the lists are merged in pieces: binary
  searches along the diagonals of the merge find where each piece starts in both
  lists, so that all pieces take the same number of ends, be they from one very
  long document or from many short ones. A piece is worked on by itself; it gives
  the common ends in it, and a group that runs on into the next piece is closed
  by the first common end there.
* Documents are counted in blocks. Each block sends every pair that it has once,
  with its number of documents, and gets back the pair's count in the whole
  corpus. A pair that all documents have is one row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillroll.llm.batches import stage, utf8

# Token ends merged in one piece.
PIECE_ENDS = 1 << 16
# A block is closed when its documents have so many different pairs in all.
BLOCK_PAIRS = 1 << 21
# Groups with more links than this are counted by their distinct ids.
LARGE_GROUP = 64
_ID_BITS = np.int64(32)
# Where the byte-level tokenizer cuts a text before it joins bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_vocabularies: dict[tuple[str, str], tuple] = {}


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: printable
    ones of Latin-1 stand for themselves, the others for those from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes that each id stands for, their number, and the id as text."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(x) for x in pieces], np.int64)
        self.names = [str(i) for i in range(len(pieces))]

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text


def load_tokenizers(bytes_path: str, pieces_path: str) -> tuple[Encoding, Vocabulary, SentencePieceProcessor, Vocabulary]:
    """Both tokenizers with their vocabularies, once for each Python process. The
    byte-level one joins the bytes with the lowest id first, which its vocabulary
    lists in the order of its merges; special tokens are left out of it."""
    if (bytes_path, pieces_path) not in _vocabularies:
        vocabulary = Tokenizer.from_file(bytes_path)
        special = vocabulary.get_added_tokens_decoder()
        alphabet = byte_alphabet()
        first = [
            b"" if i in special else bytes(alphabet[c] for c in vocabulary.id_to_token(i))
            for i in range(vocabulary.get_vocab_size())
        ]
        ranks = {piece: i for i, piece in enumerate(first) if i not in special}
        one = Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        other = SentencePieceProcessor(model_file=pieces_path)
        second = [
            bytes([int(other.id_to_piece(i)[3:-1], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
            for i in range(other.get_piece_size())
        ]
        _vocabularies[bytes_path, pieces_path] = one, Vocabulary(first), other, Vocabulary(second)
    return _vocabularies[bytes_path, pieces_path]


def merge_starts(one: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of ``size`` merged ends starts in both sorted lists, with
    the lists' lengths at the end. All diagonals are searched at once."""
    diagonals = np.append(np.arange(0, len(one) + len(other), size), len(one) + len(other))
    low, high = np.maximum(0, diagonals - len(other)), np.minimum(diagonals, len(one))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        at = np.where(open_, middle, 0)
        # Of equal ends, that of the first list comes first.
        first = one[at] <= other[np.where(open_, diagonals - middle - 1, 0)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonals - low


def common_ends(one: np.ndarray, other: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of strictly rising ends at which they are equal."""
    if not len(one) or not len(other):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first, second = merge_starts(one, other, size)
    found = []
    for a, b, c, d in zip(first, first[1:], second, second[1:], strict=False):
        # The partner of a piece's last end may be the first one of the next piece.
        part = other[c : d + 1]
        at = np.searchsorted(part, one[a:b])
        hit = np.flatnonzero(at < len(part))
        hit = hit[part[at[hit]] == one[a:b][hit]]
        found.append((a + hit, c + at[hit]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def linked_pairs(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of linked ids of a document, with how often each is linked.
    ``a_ends`` and ``b_ends`` are the ends of its groups in both lists of ids."""
    in_a, in_b = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    links = in_a * in_b
    small = np.flatnonzero(links <= LARGE_GROUP)
    n = links[small]
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    width = np.repeat(in_b[small], n)
    left = a[np.repeat(a_ends[small] - in_a[small], n) + nth // width]
    right = b[np.repeat(b_ends[small] - in_b[small], n) + nth % width]
    codes, times = [left << _ID_BITS | right], [np.ones(len(left), np.int64)]
    for g in np.flatnonzero(links > LARGE_GROUP).tolist():
        ids_a, times_a = np.unique(a[a_ends[g] - in_a[g] : a_ends[g]], return_counts=True)
        ids_b, times_b = np.unique(b[b_ends[g] - in_b[g] : b_ends[g]], return_counts=True)
        codes.append((ids_a[:, None] << _ID_BITS | ids_b).ravel())
        times.append((times_a[:, None] * times_b).ravel())
    pairs, which = np.unique(np.concatenate(codes), return_inverse=True)
    return pairs, np.bincount(which, np.concatenate(times), len(pairs)).astype(np.int64)


def written_groups(a: list[str], b: list[str], a_ends: list[int], b_ends: list[int]) -> str:
    """The groups as text: ``a1,a2|b1;a3|b2``."""
    parts, i, j = [], 0, 0
    for k, m in zip(a_ends, b_ends, strict=True):
        parts += (",".join(a[i:k]) if k - i > 1 else a[i], b[j] if m - j == 1 else ",".join(b[j:m]))
        i, j = k, m
    return ";".join(map("|".join, zip(parts[::2], parts[1::2], strict=True)))


_ALIGNED = (
    "block long, own boolean, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs binary, times binary"
)


def _aligned(bytes_path: str, pieces_path: str):
    """Documents with their groups and pairs, and behind those of each block a row
    with all its pairs and their numbers of documents."""
    names = [field.split()[0] for field in _ALIGNED.split(", ")]
    types = [pa.int64(), pa.bool_(), *[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, first, other, second = load_tokenizers(bytes_path, pieces_path)
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def summary() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            return rows([(block, True, *[None] * 6, pairs.tobytes(), counts.tobytes())])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                out = []
                for row, pairs in _align_texts(part, one, first, other, second):
                    out.append((block, False, *row))
                    if pairs is not None:
                        held.append(pairs)
                        size += len(pairs)
                yield rows(out)
                if size >= BLOCK_PAIRS:
                    yield summary()
                    block, held, size = block + 1, [], 0
        if held:
            yield summary()

    return run


def _align_texts(part: pa.RecordBatch, one, first: Vocabulary, other, second: Vocabulary) -> Iterator[tuple]:
    """(doc_id, n_a, ..., times) and the pairs of each text."""
    ids = part.column(0).to_pylist()
    texts = [b" " + text if text else b"" for text in utf8(part.column(1))]
    strings = [text.decode() for text in texts]
    a_ids = [one.encode_ordinary(text) for text in strings]
    b_ids = other.encode([text[1:] for text in strings], num_threads=1)
    for i, text in enumerate(texts):
        if not (text and first.spells(a_ids[i], text) and second.spells(b_ids[i], text)):
            a_ids[i], b_ids[i] = [], []
    a, b = (np.array([x for each in lists for x in each], np.int64) for lists in (a_ids, b_ids))
    # All documents stand one behind the other, so each ends with a common end.
    in_a, in_b = common_ends(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]))
    a_stops, b_stops = (np.cumsum([len(x) for x in lists]) for lists in (a_ids, b_ids))
    cuts = np.searchsorted(in_a, a_stops).tolist()
    at = a_start = b_start = 0
    for i, doc_id in enumerate(ids):
        if not a_ids[i]:
            yield (doc_id, 0, 0, 0, 0, "", None, None), None
            continue
        a_ends, b_ends = in_a[at : cuts[i]] + 1 - a_start, in_b[at : cuts[i]] + 1 - b_start
        own_a, own_b = a[a_start : a_stops[i]], b[b_start : b_stops[i]]
        pairs, times = linked_pairs(own_a, own_b, a_ends, b_ends)
        text = written_groups(
            [first.names[x] for x in a_ids[i]], [second.names[x] for x in b_ids[i]], a_ends.tolist(), b_ends.tolist()
        )
        digest = sha256(text.encode()).hexdigest()
        yield (
            doc_id, len(own_a), len(own_b), len(a_ends), int(times.sum()), digest, pairs.tobytes(), times.tobytes(),
        ), pairs
        at, a_start, b_start = cuts[i], int(a_stops[i]), int(b_stops[i])


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, pair, n) of the blocks' own rows."""
    for batch in batches:
        for block, pairs, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            pairs = np.frombuffer(pairs, np.int64)
            columns = [np.full(len(pairs), block), pairs, np.frombuffer(counts, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["block", "pair", "n"])


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents with ``n_best`` and ``count_sum``, from rows in which each
    block's pairs, in order, come before its documents."""
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    block, known, parts = None, None, []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        documents = batch.column("document").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (documents[1:] != documents[:-1]))).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(blocks)], strict=True):
            part = batch.slice(start, end - start)
            if blocks[start] != block:
                block, known, parts = blocks[start], None, []
            if not documents[start]:
                parts.append([part.column(x).to_numpy(zero_copy_only=False) for x in ("pair", "total", "top")])
                continue
            if known is None and parts:
                known = [np.concatenate(x) for x in zip(*parts, strict=True)]
            best, sums = [], []
            for pairs, times in zip(part.column("pairs").to_pylist(), part.column("times").to_pylist(), strict=True):
                times = np.frombuffer(times or b"", np.int64)
                if len(times):
                    at = np.searchsorted(known[0], np.frombuffer(pairs, np.int64))
                    best.append(int(times[known[1][at] == known[2][at]].sum()))
                    sums.append(int((times * known[1][at]).sum()))
                else:
                    best.append(0)
                    sums.append(0)
            columns = [part.column(x) for x in kept] + [pa.array(best, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each row of ``docs(doc_id, text)``.

    ``bytes_path`` names a byte-level tokenizer (A), which reads the text with a
    space before it, and ``pieces_path`` a sentencepiece model (B), which adds
    that space itself; both files must be on every machine. Returns ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to
    the id that most documents link with the same A id), ``count_sum`` (documents
    that hold a link's pair, over all links) and ``groups_sha256`` (of the groups
    as ``a1,a2|b1;a3|b2``). Null and empty texts, and texts that one of the
    tokenizers doesn't give back as they were, have no tokens and an empty digest.
    Ids may be null or repeated: each row is a document. Other columns are
    ignored; an empty table gives an empty one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = stage(docs.mapInArrow(_aligned(bytes_path, pieces_path), _ALIGNED), "aligned")
    found = aligned.where("own").select("block", "pairs", "times").mapInArrow(_block_pairs, "block long, pair long, n long")
    totals = found.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("a", F.shiftright("pair", 32))
    totals = totals.join(totals.groupBy("a").agg(F.max("total").alias("top")), "a").select("pair", "total", "top")
    answers = found.select("block", "pair").join(totals, "pair").withColumn("document", F.lit(False))
    rows = aligned.where("not own").drop("own").withColumn("document", F.lit(True))
    rows = answers.unionByName(rows, allowMissingColumns=True).repartition("block")
    return rows.sortWithinPartitions("block", "document", "pair").mapInArrow(
        _weighed,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long",
    )
